"""Helpers for building small test corpora. All texts, URLs and chat turns in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING"
PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """doc key words n_words size count kept spans host path start hash probe copies data
    signature parts matches quality votes template ids salt tie""".split() + [
    "dotted.name"
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from the rows, adding extra columns with conflicting names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def random_words(n_words: int, seed: int) -> list[str]:
    """Generate random six-letter words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_python(rows: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().sparkPlan().toString()
        )
    )
