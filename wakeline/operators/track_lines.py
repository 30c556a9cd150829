"""Split, validate and parse the lines of per-vessel CSV files.

A track file has a header followed by ``ship,x,y,v,d,time`` lines, plus ``,type`` if labelled.
Header names vary, so fields are read by position. There is no quoting. Blank (space-only) lines are
skipped, and ``seq`` numbers the remaining lines after the header from 0, including invalid ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns
from wakeline.functions.times import parse_time
from wakeline.operators.reports import SIGNAL_COLUMNS, clean_signals

# Reasons for rejecting a line, in order of precedence.
PARSE_ERRORS = ("bad_width", "bad_ship", "bad_number")

POINT_COLUMNS = ("file_id", "seq", "labelled", "ship", *SIGNAL_COLUMNS, "time", "type")

_SHIP_PATTERN = r"\A[0-9]{1,18},"
_SHIP_AND_NUMBERS_PATTERN = _SHIP_PATTERN + r"(?:(?:-?[0-9]+(?:\.[0-9]+)?|NaN)?,){4}"


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per data line, with ``seq`` and ``text``."""
    raw_lines = F.split(F.replace("content", F.lit("\r"), F.lit("\n")), "\n")
    non_blank = F.filter(raw_lines, lambda text: F.trim(text) != "")
    lines = files.select("*", F.posexplode(non_blank).alias("place", "text")).drop(
        "content"
    )
    return drop_header(lines)


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop each file's header (``place`` 0) and number the remaining lines from 0 as ``seq``."""
    return (
        lines.filter("place > 0").withColumn("seq", F.expr("place - 1L")).drop("place")
    )


def detect_parse_error() -> Column:
    """Return a line's ``PARSE_ERRORS`` code based on ``text`` and ``labelled``; null if valid."""
    text = F.col("text")
    n_commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return (
        F.when(n_commas != F.when(F.col("labelled"), 6).otherwise(5), "bad_width")
        .when(text.rlike(_SHIP_AND_NUMBERS_PATTERN), F.lit(None))
        .when(text.rlike(_SHIP_PATTERN), "bad_number")
        .otherwise("bad_ship")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``fault`` error code and parse the fields of valid lines; empty fields become null."""
    validated = lines.withColumn("fault", detect_parse_error())
    return _with_fields(validated, F.when(F.col("fault").isNull(), F.col("text")))


def parse_valid_points(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the valid lines into reports, keeping any file-level ``passthrough_cols``."""
    valid_lines = lines.filter(detect_parse_error().isNull())
    return _with_fields(valid_lines, F.col("text")).select(
        *POINT_COLUMNS, *passthrough_cols
    )


def _with_fields(lines: DataFrame, text: Column) -> DataFrame:
    signal_types = dict.fromkeys(SIGNAL_COLUMNS, "double")
    field_types = {"ship": "bigint", **signal_types, "time": "string", "type": "string"}
    field_exprs = {
        name: F.expr(f"try_cast(nullif(get(fields, {index}), '') AS {dtype})")
        for index, (name, dtype) in enumerate(field_types.items())
    }
    tokenized = lines.withColumn("fields", F.split(text, ","))
    return clean_signals(tokenized.withColumns(field_exprs).drop("fields"))


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and tag each with its destination ``table``.

    This is ``labelled_points``, ``unlabelled_points`` or ``quarantine``; quarantined lines keep
    their ``fault`` and ``text``. A write partitioned by ``table`` populates all three in one pass.
    """
    points_table = "if(labelled, 'labelled_points', 'unlabelled_points')"
    return parse_lines(lines).selectExpr(
        *POINT_COLUMNS,
        "fault",
        "if(fault IS NULL, NULL, text) AS text",
        f"if(fault IS NULL, {points_table}, 'quarantine') AS table",
    )


def select_routed_points(routed: DataFrame) -> DataFrame:
    """Select the labelled and unlabelled points from the stored output of ``route_lines``."""
    return routed.filter(F.col("table") != "quarantine").select(*POINT_COLUMNS)


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count accepted lines, errors and ships per file, and check its name against the ship id."""
    lines = parse_lines(
        split_lines(deliveries.select("file_id", "labelled", "content"))
    )
    counts = {
        "n_lines": "count(*)",
        "accepted": "count_if(fault IS NULL)",
        **{error: f"count_if(fault = '{error}')" for error in PARSE_ERRORS},
        "bad_times": "count_if(fault IS NULL AND ts IS NULL)",
    }
    timestamped = lines.withColumn("ts", parse_time(F.col("time")))
    per_ship = timestamped.groupBy("file_id", "ship").agg(*as_columns(counts))
    totals = {**{name: f"sum({name})" for name in counts}, "n_ships": "count(ship)"}
    per_file = per_ship.groupBy("file_id").agg(
        *as_columns(totals), F.max("ship").alias("ship")
    )
    audit_exprs = {
        **{name: f"ifnull({name}, 0)" for name in totals},
        "name_matches": "ifnull(n_ships = 1 AND file_name = string(ship) || '.csv', false)",
    }
    files = deliveries.select("file_id", "file_name").join(per_file, "file_id", "left")
    return files.select("file_id", *as_columns(audit_exprs))
