"""CSV import and export of points and feature importance rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns, finite_or_null
from wakeline.sources.csv_records import MAX_RECORD_BYTES, parse_fields, read_records
from wakeline.storage import Location

# UTF-8 with doubled quotes and no trimming, so that any text survives a round trip.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FAILFAST_OPTIONS = {**CSV_DIALECT, "mode": "FAILFAST"}

# Columns of a point file, in order. Only labelled files have the final ``type`` column.
_KEYS = ("seq", "ship")
_SIGNALS = ("x", "y", "v", "d")
_TEXTS = ("time", "type")

_RANKING_SCHEMA = "name STRING, score DOUBLE, n_folds BIGINT, rank INT, model INT"


def write_csv(
    df: DataFrame, path: str, header: bool = True, per: str | None = None
) -> None:
    """Write ``df`` as CSV to a new folder, optionally partitioned by the column ``per``."""
    writer = df.write.options(header=header, lineSep="\n", **CSV_DIALECT)
    (writer.partitionBy(per) if per else writer).csv(path)


def write_points_csv(points: DataFrame, path: str) -> None:
    """Write a point table, with ``seq`` as the unnamed leading index column."""
    columns = [
        "ship",
        "x",
        "y",
        "v",
        "d",
        "time",
        *(["type"] if "type" in points.columns else []),
    ]
    write_csv(points.select(F.col("seq").alias(""), *columns), path)


def parse_points_csv(
    spark: SparkSession,
    path: str,
    labelled: bool,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse a point file into reports, setting ``fault`` and raw ``text`` on malformed records.

    Fields are mapped by position, and the leading index column gives the report order. Empty fields
    and non-finite numbers such as ``inf`` and ``nan`` become null. ``fault`` is the first matching
    error code among ``open_quote``, ``bad_width``, ``bad_key`` and ``bad_number``.
    """
    columns = [*_KEYS, *_SIGNALS, *_TEXTS[: 1 + labelled]]
    records = read_records(spark, path, max_record_bytes)
    fields_df = records.withColumn("fields", parse_fields(F.col("record")))
    raw_exprs = {
        name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(columns)
    }
    dtypes = dict.fromkeys(_KEYS, "BIGINT") | dict.fromkeys(_SIGNALS, "DOUBLE")
    cast_exprs = {
        name: f"try_cast({raw_exprs[name]} AS {dtypes.get(name, 'STRING')})"
        for name in columns
    }
    error_checks = {
        "open_quote": "fields IS NULL",
        "bad_width": f"size(fields) != {len(columns)}",
        "bad_key": " OR ".join(f"{name} IS NULL" for name in _KEYS),
        "bad_number": " OR ".join(
            f"{n} IS NULL AND {raw_exprs[n]} IS NOT NULL" for n in _SIGNALS
        ),
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{code}'" for code, condition in error_checks.items()
    )
    validated_df = fields_df.select("*", *as_columns(cast_exprs)).selectExpr(
        "*", f"CASE {cases} END AS fault"
    )
    signals = (f"{finite_or_null(name)} AS {name}" for name in _SIGNALS)
    text = "if(fault IS NULL, NULL, record) AS text"
    return validated_df.selectExpr(
        "ship", "seq", *signals, *_TEXTS[: 1 + labelled], "fault", text
    )


def read_points_csv(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Read the reports in a point file, failing on any malformed record."""
    assertion = "assert_true(fault IS NULL, fault || ' in CSV record ' || left(text, 200)) IS NULL"
    parsed_df = parse_points_csv(spark, path, labelled)
    columns = parsed_df.drop("fault", "text").columns
    return parsed_df.selectExpr(
        *(f"if({assertion}, {name}, NULL) AS {name}" for name in columns)
    )


def load_points_csv(
    target: Location,
    path: str,
    labelled: bool,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse a point file once into the ``target`` table and return the valid reports.

    Malformed records go to the ``table=quarantine`` partition with their error code and raw text.
    """
    parsed_df = parse_points_csv(target.spark, path, labelled, max_record_bytes)
    routed_df = parsed_df.selectExpr(
        "*", "if(fault IS NULL, 'points', 'quarantine') AS table"
    )
    stored_df = target.write_table(routed_df, per="table")
    return stored_df.filter("table = 'points'").drop("fault", "text", "table")


def write_rankings(rankings: DataFrame, path: str) -> None:
    """Write one file per model, with features sorted by descending importance."""
    selected_df = rankings.select("name", "score", "n_folds", "rank", "model")
    sorted_df = selected_df.repartition("model").sortWithinPartitions("model", "rank")
    write_csv(sorted_df, path, per="model")


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature rankings written by ``write_rankings``."""
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", **_FAILFAST_OPTIONS
    )
    rankings = reader.schema(_RANKING_SCHEMA).csv(path).fillna({"name": ""})
    return rankings.select("model", "name", "n_folds", "score", "rank")


def read_importances(spark: SparkSession, path: str, default_model: int) -> DataFrame:
    """Read any ranking CSV with ``name`` and ``score`` columns as a feature importance table.

    ``path`` is a CSV file, a folder of CSV files, or a stored output such as ``rankings``.
    ``default_model`` is used if there is no ``model`` column. Different scores for the same name
    are treated as separate folds, so they are averaged downstream.
    """
    location = Location(spark, str(path))
    reader = spark.read.options(header=True, multiLine=True, **_FAILFAST_OPTIONS)
    ranking = reader.csv((location.current() or location).uri)
    return ranking.selectExpr(
        "ifnull(name, '') AS name",
        f"int({'model' if 'model' in ranking.columns else default_model}) AS model",
        "hash(score) AS fold",
        "double(score) AS score",
    )
