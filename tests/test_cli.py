import json
import sqlite3
from contextlib import closing

import pytest

from motivemap.cli import main
from motivemap.sources.tables import read_table


@pytest.fixture
def cli(spark, capsys):
    """Provide a CLI runner that checks the exit status and returns stdout (stderr on failure)."""

    def run(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def test_sqlite_import_preserves_row_order_and_handles_mixed_types(
    spark, cli, tmp_path
):
    with closing(sqlite3.connect(tmp_path / "store.db")) as conn, conn:
        conn.execute(
            "CREATE TABLE APPS "
            "(OriginalID, title, genre, categories, realInstalls, reviews, score, extra)"
        )
        rows = [
            ("b", 2048, None, "", 1000.0, "many", 4, 0),
            (None, "é\n", "Tools", None, "1,000+", 7.0, "4.5", 0),
        ]
        conn.executemany("INSERT INTO APPS VALUES (?, ?, ?, ?, ?, ?, ?, ?)", rows * 20)
        conn.execute("DELETE FROM APPS WHERE rowid BETWEEN 3 AND 12")
    cli("import", tmp_path / "store.db", tmp_path)
    assert "exists already" in cli("import", tmp_path / "store.db", tmp_path, status=1)
    listings = sorted(read_table(spark, str(tmp_path), "apps").collect())
    assert [row.seq for row in listings] == [1, 2, *range(13, 41)]
    assert listings[0] == (1, "b", "2048", None, "", "1000", None, 4.0)
    assert listings[1] == (2, None, "é\n", "Tools", None, "1,000+", 7, 4.5)


def test_csv_import_requires_order_column(spark, cli, tmp_path):
    csv_path = tmp_path / "apps.csv"
    csv_path.write_bytes(
        b"n,OriginalID,title,genre,categories,real_installs,reviews,score\r\n"
        b'7,a," ""A""",,,5,20.0,1\r\n'
    )
    assert "lack these columns: seq" in cli(
        "import", csv_path, tmp_path, "--format=csv", status=1
    )
    cli("import", csv_path, tmp_path, "--format=csv", "--order=n")
    assert read_table(spark, str(tmp_path), "apps").collect() == [
        (7, "a", ' "A"', None, None, "5", 20, 1.0)
    ]


def test_query_commands_read_build_output(spark, cli, inputs, tmp_path):
    titles = ["Unmapped Chat", "Chat Now", "Chess Clock"]
    output_dir = tmp_path / "out"
    data_dir = inputs(
        apps=[{"original_id": title, "title": title} for title in titles],
        app_vectors=[
            {"original_id": title, "embedding": [len(title), 0]} for title in titles[1:]
        ],
    )
    assert "Build the catalogue first" in cli("stats", output_dir, status=1)
    assert (
        json.loads(
            cli("build", data_dir, output_dir, "--builtin-rules", "--vector-width=2")
        )["n_embedded"]
        == 2
    )
    assert json.loads(cli("stats", output_dir))["driver_distribution"] == {
        "Achievement": 1,
        "Connection": 2,
    }
    assert json.loads(cli("search", output_dir, "CH"))["title"] == "Chat Now"
    assert json.loads(cli("search", output_dir, "ch", "--driver-facet=Growth")) is None
    assert "Chess Clock" in cli(
        "run", "dashboard.hover_points", data_dir, "--build-dir", output_dir
    )
    cli("feed", output_dir, tmp_path / "feed", "--class-facet=PRAGMATIC")
    assert [row.title for row in spark.read.json(str(tmp_path / "feed")).collect()] == [
        "Chess Clock"
    ]


def test_build_retries_failed_requests_only_with_retry_failed_flag(
    cli, inputs, tmp_path
):
    # The dummy URL has an unsupported scheme, so every request fails.
    build_args = [
        "build",
        inputs(apps=[{}]),
        tmp_path / "out",
        "--judge",
        "nowhere://models",
        "chat",
    ]
    reports = (
        json.loads(cli(*build_args, *flags)) for flags in ([], [], ["--retry-failed"])
    )
    assert [report["n_apps_asked"] for report in reports] == [1, 0, 1]


def test_jobs_run_by_name(cli, awkward):
    assert "deterministic_genre" in cli(
        "run", "classification.method_distribution", awkward
    )
    assert "no job called" in cli("run", "classification.nothing", awkward, status=1)
