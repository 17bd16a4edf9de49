"""The records and model replies below, damaged ones included, are made up for the tests."""

from motivemap.plans import audit, listings

INVALID_JSON = ("invalid", "ERROR", "ERROR", "Exception: invalid JSON")
BAD_VERDICT = ("invalid", "ERROR", "ERROR", "Exception: bad verdict")


def unparseable(excerpt: str) -> tuple:
    return "unparseable", "ERROR", "ERROR", f"Unparseable response: {excerpt}"


def test_parse_verdicts_handles_valid_and_malformed_responses(spark, inputs):
    cases = {
        '```json\n{"psychographic": "hedonic", "motivational_driver": "Growth ", '
        '"reasoning": "\\u00e9"}```': ("parsed", "HEDONIC", "Growth ", "é"),
        "{}": ("parsed", "", "", ""),
        '{"a": {"psychographic": "HEDONIC"}}': ("parsed", "", "", ""),
        '{"motivational_driver": null, "reasoning": 5}': ("parsed", "", None, None),
        '{"psychographic": 1, "psychographic": "x"}': ("parsed", "X", "", ""),
        '{"n": [NaN, -Infinity]}': ("parsed", "", "", ""),
        '{"n": ' + "9" * 5000 + "}": ("parsed", "", "", ""),
        '{"reasoning": "\\ud83c\\udfb2 \\ud83c"}': (
            "parsed",
            "",
            "",
            "\U0001f3b2 \ufffd",
        ),
        " " * 20_000 + 'so {"reasoning": "late"}': ("parsed", "", "", "late"),
        '{"psychographic": null}': BAD_VERDICT,
        '{"psychographic": ["HEDONIC"]}': BAD_VERDICT,
        '{"a": 1} {"b": 2}': INVALID_JSON,
        "{'a': 1}": INVALID_JSON,
        '{"a": 1,}': INVALID_JSON,
        '{"a": "raw\nbreak"}': INVALID_JSON,
        "} {": INVALID_JSON,
        '{"a": ' + "[" * 200_000 + "}": INVALID_JSON,
        None: unparseable(""),
        '\t {"cut": \n': unparseable('{"cut":'),
        "\U0001f3b2" * 150: unparseable("\U0001f3b2" * 100),
    }
    data_dir = inputs(judge_replies=[{"response": response} for response in cases])
    actual = [
        row[2:] for row in sorted(audit.parse_verdicts(spark, data_dir).collect())
    ]
    assert actual == list(cases.values())


def test_ingest_parses_valid_records_and_quarantines_rejected_lines(
    spark, inputs, tmp_path
):
    null_fields = (None,) * 7
    cases = {
        'id," a,""b""\r\n",G,\\,1+,2002.0,-4.50': (
            "ok",
            "id",
            ' a,"b"\r\n',
            "G",
            "\\",
            "1+",
            2002,
            -4.5,
        ),
        ',"",,,,"",': ("ok", *null_fields),
        f'id,"{'x""' * 50_000}",,,,{"9" * 18},3': (
            "ok",
            "id",
            'x"' * 50_000,
            None,
            None,
            None,
            10**18 - 1,
            3.0,
        ),
        '"original_id",b,c,d,e,reviews,score': ("header", *null_fields),
        f"a,b,c,d,e,{'9' * 19},1": ("bad_number", *null_fields),
        "a,b,c,d,e,1.5,": ("bad_number", *null_fields),
        'a,b,c,d,e,,"1\n"': ("bad_number", *null_fields),
        "original_id,too,few": ("malformed", *null_fields),
        'a, "b",c,d,e,1,2': ("malformed", *null_fields),
        "a,b,c,d,e,1,2\r": ("malformed", *null_fields),
        None: ("malformed", *null_fields),
    }
    data_dir = inputs(listing_lines=[{"raw_line": line} for line in cases])
    result_df = listings.ingest_listing_lines(spark, data_dir, str(tmp_path))
    assert [row[1:] for row in sorted(result_df.collect())] == list(cases.values())
    quarantined_rows = sorted(
        spark.read.parquet(str(tmp_path / "quarantine")).collect()
    )
    assert [row[1:] for row in quarantined_rows] == [
        (line, expected[0]) for line, expected in cases.items() if expected[0] != "ok"
    ]
