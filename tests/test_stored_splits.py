from motivemap.plans.dataset import Dataset
from motivemap.sources import csv_export
from motivemap.sources.storage import materialize
from tests.support import assert_same_table


def test_multi_pass_and_single_pass_exports_overwrite_same_rows(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    apps_df = materialize(dataset.with_positions(dataset.detailed), "apps")
    single_pass_dir = str(tmp_path / "once")
    multi_pass_dir = str(tmp_path / "each")
    for df in (apps_df, apps_df.filter("motivational_driver = 'Escape'")):
        csv_export.write_splits(df, single_pass_dir)
        csv_export.write_stored_splits(df, multi_pass_dir)
        assert_same_table(
            csv_export.read_splits(spark, multi_pass_dir),
            csv_export.read_splits(spark, single_pass_dir),
        )
