"""Read Parquet inputs and validate them against their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from motivemap.errors import MissingTableError, SchemaError
from motivemap.functions.vectors import STORED_WIDTH
from motivemap.sources.schemas import INPUT_TABLES, Schema, to_ddl
from motivemap.sources.storage import exists

# Stored types that can be read as the declared type without loss.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}


@dataclass(frozen=True)
class Inputs:
    """Input configuration that every job accepts in place of a plain input directory.

    ``tables`` maps input names to paths outside ``folder``, such as another job's output. If
    ``build_dir`` is set, the catalog and its map are read from the build published there.
    """

    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)
    vector_width: int = STORED_WIDTH
    builtin_rules: bool = False
    build_dir: str | None = None

    @classmethod
    def of(cls, data_dir: "DataDir", **overrides) -> "Inputs":
        """Convert ``data_dir`` to ``Inputs``, applying any ``overrides`` that aren't None."""
        inputs = data_dir if isinstance(data_dir, cls) else cls(data_dir)
        return replace(inputs, **{k: v for k, v in overrides.items() if v is not None})

    def with_table(self, name: str, path: str) -> "Inputs":
        """Return a copy that reads the table ``name`` from ``path``."""
        return replace(self, tables={**self.tables, name: path})


DataDir = str | Inputs


def table_path(data_dir: DataDir, name: str) -> str:
    """Return the path of the input table ``name``: a Parquet file or directory."""
    inputs = Inputs.of(data_dir)
    return inputs.tables.get(name, f"{inputs.folder}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The stored schema is validated first because Spark fills missing columns with nulls, which
    would silently assign the fallback label to every app.
    """
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if not exists(spark, path):
        raise MissingTableError(f"The input table {name} was not found at {path}.")
    require_columns(spark.read.parquet(path), schema, path)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def require_columns(df: DataFrame, schema: Schema, source: str) -> None:
    """Raise a ``SchemaError`` listing all missing or mistyped columns. Extras are allowed."""
    actual = dict(df.dtypes)
    errors = []
    for name, dtype in schema.items():
        if name not in actual:
            errors.append(f"column {name} is missing")
        elif actual[name] != dtype and actual[name] not in _COMPATIBLE_TYPES.get(
            dtype, ()
        ):
            errors.append(f"column {name} is {actual[name]} instead of {dtype}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}.")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
