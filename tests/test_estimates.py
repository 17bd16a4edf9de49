import numpy as np

from motivemap.plans import attention, attention_sql, dataset_sql, listings, popularity
from tests.support import assert_same_table, run_sql, write_inputs


def assert_close_counts(approx_df, exact_table, n_keys: int) -> None:
    actual = {row[:n_keys]: row[n_keys:] for row in approx_df.collect()}
    expected = {
        row[:n_keys]: row[n_keys:] for row in zip(*exact_table.to_pydict().values())
    }
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(actual[key], counts)
        ), key


def test_approx_unique_apps_per_genre_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(genre) = 1, 'all', 'genre'), genre, count(*),
               count(DISTINCT original_id), count(DISTINCT title)
        FROM apps GROUP BY ROLLUP (genre)
    """
    assert_close_counts(
        listings.approx_unique_apps(spark, data_dir), run_sql(data_dir, exact_sql), 3
    )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    apps = [{"original_id": f"example.app{n}", "genre": "Tools"} for n in range(60_000)]
    baseline_df = listings.approx_unique_apps(
        spark, write_inputs(tmp_path / "once", apps=apps)
    )
    with_duplicates_df = listings.approx_unique_apps(
        spark, write_inputs(tmp_path / "again", apps=apps[::-1] + apps)
    )
    assert_same_table(baseline_df.drop("n_rows"), with_duplicates_df.drop("n_rows"))
    assert all(abs(row.approx_ids - 60_000) < 3000 for row in baseline_df.collect())


def test_approx_daily_and_weekly_users_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH logs AS ({attention_sql.LABELLED_LOGS})
        SELECT day, motivational_driver, count(DISTINCT user_id) FILTER (usage_date = day),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT usage_date AS day, motivational_driver FROM logs)
        JOIN logs USING (motivational_driver) WHERE usage_date BETWEEN day - 6 AND day GROUP BY 1, 2
    """
    assert_close_counts(
        attention.approx_daily_users(spark, data_dir), run_sql(data_dir, exact_sql), 2
    )


def test_approx_install_quantiles_within_rank_tolerance(spark, data_dir):
    known_installs_sql = f"""
        SELECT motivational_driver, list(installs ORDER BY installs)
        FROM (SELECT *, {dataset_sql.KNOWN_INSTALLS} AS installs FROM ({dataset_sql.CLASSIFIED}))
        WHERE installs IS NOT NULL GROUP BY 1
    """
    installs_by_driver = dict(
        zip(*run_sql(data_dir, known_installs_sql).to_pydict().values())
    )
    rows = popularity.approx_install_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (d, p) for d in sorted(installs_by_driver) for p in (25, 50, 75, 90, 99)
    ]
    for driver, percentile, n_known, installs in rows:
        ranks = 1 + np.flatnonzero(np.array(installs_by_driver[driver]) == installs)
        assert n_known == len(installs_by_driver[driver])
        assert np.abs(ranks - percentile * n_known / 100).min() <= 0.001 * n_known + 1
