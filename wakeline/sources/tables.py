"""Readers and explicit schemas for the input tables.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
The output folder of a job that writes any of these tables can also be used as a data folder.
"""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.storage import Location

_REPORT_SCHEMA = (
    "ship BIGINT, seq BIGINT, x DOUBLE, y DOUBLE, v DOUBLE, d DOUBLE, time STRING"
)

SCHEMAS = {
    "train_points": f"{_REPORT_SCHEMA}, type STRING",
    "test_points": _REPORT_SCHEMA,
    "track_files": (
        "file_id BIGINT, file_name STRING, labelled BOOLEAN, delivered_at TIMESTAMP_NTZ, "
        "content STRING"
    ),
    "report_feed": f"msg_id BIGINT, received_at TIMESTAMP_NTZ, {_REPORT_SCHEMA}",
    "scored_vessels": "ship BIGINT, fold INT, label INT",
    "oof_scores": "ship BIGINT, model INT, probs ARRAY<DOUBLE>",
    "test_scores": "ship BIGINT, model INT, fold INT, probs ARRAY<DOUBLE>",
    "raw_scores": "ship BIGINT, scores ARRAY<DOUBLE>",
    "fold_importances": "name STRING, model INT, fold INT, score DOUBLE",
}

# Maps each value of the ``source`` column to its point table.
POINT_TABLES = {"train": "train_points", "test": "test_points"}


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of a table in a data folder."""
    folder = Location(spark, str(data_dir))
    return (folder / name).current() or folder / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        locate_table(spark, data_dir, name).uri
    )


def select_table_columns(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the schema of the table ``name``."""
    return df.to(StructType.fromDDL(SCHEMAS[name]))


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the file metadata of the named tables to detect changes without opening any files."""
    paths = [locate_table(spark, data_dir, name).uri for name in names]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = "hex(ifnull(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read existing and newly added files in ``<name>.parquet`` as a stream."""
    folder = Location(spark, str(data_dir))
    if not (folder / f"{name}.parquet").exists():
        raise FileNotFoundError(f"no {name}.parquet in {data_dir}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet((folder / f"{{{name}}}.parquet").uri)


def union_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding each mapping key as ``source``. Missing columns become null."""
    tagged_dfs = [
        df.select(F.lit(source).alias("source"), "*") for source, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def read_points(
    spark: SparkSession, data_dir: str, sources: Iterable[str] = tuple(POINT_TABLES)
) -> DataFrame:
    """Read the labelled and unlabelled reports, adding a ``source`` column."""
    return union_sources(
        {s: read_table(spark, data_dir, POINT_TABLES[s]) for s in sources}
    )
