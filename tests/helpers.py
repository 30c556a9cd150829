"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.gear import GEAR_CLASSES
from wakeline.sources.tables import SCHEMAS
from wakeline.storage import Location

SEINE, GILLNET, TRAWL = GEAR_CLASSES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], part: str = "0"
) -> None:
    """Write ``rows`` as a Parquet part file of the input table ``name``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[name]), table_dir / f"part-{part}.parquet")


def make_track(ship: int, **columns: Sequence) -> list[tuple]:
    """Build ``train_points`` rows for one vessel, using constant defaults for omitted columns."""
    n = len(next(iter(columns.values())))
    defaults = {
        "x": 1.0,
        "y": 2.0,
        "v": 3.0,
        "d": 4.0,
        "time": "1110 11:58:19",
        "type": TRAWL,
    }
    values = [columns.get(name, [default] * n) for name, default in defaults.items()]
    return [(ship, *row) for row in zip(columns.get("seq", range(n)), *values)]


def make_points_df(spark: SparkSession, *tracks: list[tuple]) -> DataFrame:
    return frame(
        spark, [row for track in tracks for row in track], SCHEMAS["train_points"]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order; floats may differ by ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_types = (pa.float64(), pa.list_(pa.float64()))
    exact_cols = [
        field.name for field in actual.schema if field.type not in float_types
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in exact_cols:
            assert actual[name].type == expected[name].type, name
        for i, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair, tolerance), (
                name,
                pair,
                actual.select(exact_cols[:3]).slice(i, 1),
            )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by one or more columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_output_table(spark: SparkSession, path: Path) -> DataFrame:
    """Read the current version of an output table."""
    return Location(spark, str(path)).read_table()


def read_csv_rows(path: Path) -> list[list[str]]:
    """Read rows from a CSV file or from all part files in a Spark output directory."""
    rows = []
    for part in sorted(path.glob("part-*.csv")) if path.is_dir() else [path]:
        with part.open(encoding="utf-8", newline="") as file:
            rows += csv.reader(file)
    return rows


def macro_f1(labels: Iterable[int], predictions: Iterable[str]) -> float:
    y_true = np.array(list(labels), int)
    y_pred = np.array([GEAR_CLASSES.index(name) for name in predictions])
    scores = [
        2
        * np.sum((y_true == c) & (y_pred == c))
        / (np.sum(y_true == c) + np.sum(y_pred == c))
        for c in sorted({*y_true, *y_pred})
    ]
    return float(np.mean(scores))


def assert_probabilities(predictions: pd.DataFrame) -> None:
    """Assert ``p0`` to ``p2`` are probabilities and ``pred`` is their argmax (first on ties)."""
    probs = predictions[["p0", "p1", "p2"]].to_numpy()
    assert probs.min() >= 0
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert (
        predictions.pred.tolist()
        == np.take(GEAR_CLASSES, probs.argmax(axis=1)).tolist()
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
