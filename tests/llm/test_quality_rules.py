from motivemap.llm import queries, queries_sql
from motivemap.llm.quality_rules import apply_quality_rules
from tests.llm.support import index_by_doc_id, documents, prose, run_sql
from tests.support import assert_same_table


def test_quality_rules_match_sql_reference(spark, corpus):
    expected = run_sql(corpus, queries_sql.QUALITY_VERDICTS)
    assert_same_table(queries.quality_verdicts(spark, corpus), expected)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        "a b c x a b c",
        "a a a a",
        "a a a",
        "é😀\xa0z <b>#\n\n\né😀\xa0z <b>#",
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert index_by_doc_id(
        apply_quality_rules(documents(spark, texts)), *metric_columns
    ) == {
        0: (0, 0, 0, 0, 0),
        1: (7, 7, 0, 0, 6),
        2: (4, 4, 0, 0, 4),
        3: (3, 3, 0, 0, 0),
        4: (4, 16, 6, 1, 0),
    }


def test_document_exactly_at_threshold_passes(spark):
    def make_text(n_repeated, n_unique):
        repeated_words = [f"r{n}" for n in range(n_repeated)]
        return " ".join(
            [*repeated_words, *(f"w{n}" for n in range(n_unique)), *repeated_words]
        )

    texts = [make_text(0, 49), make_text(0, 50), make_text(15, 30), make_text(15, 29)]
    result_df = apply_quality_rules(documents(spark, texts))
    assert index_by_doc_id(result_df, "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_removes_boilerplate_lines_only_on_hosts_where_frequent(spark):
    hosts = ["big"] * 40 + [None] * 40 + ["small"] * 4
    has_footer = [n < 11 or 40 <= n < 50 or 80 <= n < 83 for n in range(84)]
    footers = [f"\n{'PAGE' if n % 2 else 'page  '} {n} of the site" for n in range(84)]
    texts = [prose(n) + footers[n] * has_footer[n] for n in range(84)]
    cleaned_df = apply_quality_rules(documents(spark, texts, source=hosts))
    expected = {n: (prose(n) if hosts[n] else texts[n], True) for n in range(84)}
    assert index_by_doc_id(cleaned_df, "clean_text", "kept") == expected


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(
    spark, as_if_large
):
    boilerplate = prose(-1, 100)
    texts = [
        f"{boilerplate}\n{prose(n + 2, 200 if n % 2 else 20)}" for n in range(600)
    ] + [prose(0)] * 30
    actual = index_by_doc_id(
        apply_quality_rules(documents(spark, texts)), "base_failed", "kept"
    )
    assert actual == {n: (False, n % 2 == 1 or n >= 600) for n in range(630)}


def test_edge_case_rows_yield_one_result_per_doc_id(unruly):
    actual = index_by_doc_id(apply_quality_rules(unruly), "n_words", "kept")
    assert actual == {1: (120, True), 2: (120, True), None: (122, True)}
