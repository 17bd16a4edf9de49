"""CSV exports of the classified catalogue for spreadsheets and other tools."""

from pyspark.sql import DataFrame, SparkSession

from motivemap.plans.dataset import Dataset
from motivemap.sources import csv_export
from motivemap.sources.storage import resolve_output_dir
from motivemap.sources.tables import DataDir

JOINT_FOLDER = "csv/joint_apps"
SPLITS_FOLDER = "csv/splits"


def export_joint_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of all apps with labels and positions, then read it back."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/{JOINT_FOLDER}"
    csv_export.write_joint(data.with_positions(data.detailed), path)
    return csv_export.read_joint(spark, path)


def export_split_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the per-class and per-driver CSV exports, then read all six back."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/{SPLITS_FOLDER}"
    csv_export.write_splits(data.with_positions(data.detailed), path)
    return csv_export.read_splits(spark, path)
