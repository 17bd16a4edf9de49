import sqlite3
from contextlib import closing
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from motivemap.functions import display, text
from motivemap.functions.installs import (
    known_installs,
    lenient_installs,
    strict_installs,
)
from motivemap.functions.vectors import vector_status
from motivemap.sources.tables import create_literal_table

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = create_literal_table(
            spark, enumerate(values), {"row": "int", "value": data_type}
        )
        return [
            row[1] for row in sorted(df.select("row", column_fn("value")).collect())
        ]

    return apply_to_values


def generate_random_count_strings() -> list[str]:
    rng = Random(5)
    tokens = [*"0123456789" * 3, *"+-,_. e\t\n\v\f\r", "9" * 18]
    return ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(3000)]


def test_strict_lenient_and_known_install_parsers(evaluate):
    cases = {
        None: (0, None, None),
        "": (0, 0, None),
        "100,000+": (0, 100000, 100000),
        " 42 ": (42, 42, None),
        "1_000": (1000, 1, None),
        "1__0": (0, 1, None),
        "007": (7, 7, 7),
        "-3": (-3, -3, None),
        "12.7": (0, 12, None),
        "5\n": (5, 5, None),
        "about 50": (0, 0, None),
        "１２": (0, 0, None),
        "0" * 30 + "9": (9, 9, None),
        "9" * 20: (LONG_MAX, LONG_MAX, None),
        "-" + "9" * 20: (LONG_MIN, LONG_MIN, None),
        "1_" * 50_000 + "1": (LONG_MAX, 1, None),
    }
    actual = [
        evaluate(parser, cases)
        for parser in (strict_installs, lenient_installs, known_installs)
    ]
    assert list(zip(*actual)) == list(cases.values())


def test_strict_installs_matches_python_int(evaluate):
    def parse_clamped_int(value: str) -> int:
        try:
            return min(max(int(value), LONG_MIN), LONG_MAX)
        except ValueError:
            return 0

    values = generate_random_count_strings()
    assert evaluate(strict_installs, values) == list(map(parse_clamped_int, values))


def test_lenient_installs_matches_sqlite_cast(evaluate):
    values = generate_random_count_strings()
    with closing(sqlite3.connect(":memory:")) as conn:
        cleaned_values = (value.replace("+", "").replace(",", "") for value in values)
        expected = [
            conn.execute("SELECT CAST(? AS INT)", [value]).fetchone()[0]
            for value in cleaned_values
        ]
    assert evaluate(lenient_installs, values) == expected


def test_two_decimals_rounds_exact_binary_value(evaluate):
    values = [n / 1000 for n in range(-1200, 5200)] + [
        1e-300,
        1e15 + 0.125,
        2.0**62,
        0.995,
        99.995,
    ]
    expected = [
        str(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(display.two_decimals, values, "double") == expected
    edge_cases = [None, float("nan"), -0.0, float("inf"), 1e19]
    expected = ["0.00", "0.00", "0.00", "Infinity", "10000000000000000000.00"]
    assert evaluate(display.two_decimals, edge_cases, "double") == expected


def test_thousands_formatting_preserves_precision(evaluate):
    values = [0, -1, 999, 1000, -1234567, LONG_MAX]
    assert evaluate(display.with_thousands, [None, *values], "bigint") == [
        "0",
        *(f"{v:,}" for v in values),
    ]


def test_sql_string_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines",
        "\U0001f3b2",
        "%_",
        "\\u0041",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(text.sql_string, values)).first()) == values
    )


def test_sql_contains_any_matches_substrings_literally(evaluate):
    condition = F.expr(
        text.sql_contains_any("value", ["c++", "a.b", "it's $5", "x|y", "é\\"])
    )
    texts = ["my c++", "a.b", "it's $5!", "x|y", "café\\", "cc", "axb", "x", None]
    assert evaluate(lambda _: condition, texts) == [True] * 5 + [False] * 3 + [None]


def test_contains_word_prefix_matches_prefix_literally(evaluate):
    texts = ["c++", "abc++", "abc++ 1c++", "ccc", None]
    actual = evaluate(
        lambda column: text.contains_word_prefix(column, F.lit("c++")), texts
    )
    assert actual == [True, False, True, False, None]


def test_vector_status_flags_invalid_vectors(evaluate):
    non_finite_vectors = [
        [1.0, value] for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    vectors = [
        None,
        [],
        [float("nan")],
        [0.0, 0.0],
        [3e38, -3e38],
        [None, None],
        *non_finite_vectors,
    ]
    actual = evaluate(
        lambda column: vector_status(column, width=2), vectors, "array<float>"
    )
    assert actual == [
        "failed",
        "failed",
        "wrong_width",
        "ok",
        "ok",
        *["not_finite"] * 5,
    ]
