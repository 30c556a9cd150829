"""Streaming queries over individual position reports.

Corrections can arrive at any time, so the queries use no watermark and never drop late reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns
from wakeline.functions.motion import speed_by_regime
from wakeline.operators.feature_sets import BASIC
from wakeline.operators.features import compute_track_features
from wakeline.operators.reports import clean_signals, with_calendar
from wakeline.operators.revisions import MESSAGE_RECENCY, REPORT_KEY, get_latest_rows
from wakeline.sources.bucketed_tables import BucketedTable
from wakeline.sources.stored_tables import UpsertTable
from wakeline.storage import Location
from wakeline.streaming.running import QueryHandle, start

# Reports are bucketed by ship and track segment (``stretch``) of this many sequence numbers.
STRETCH = ("ship", "stretch")
STRETCH_REPORTS = 65_536

DAILY_KEY = (*STRETCH, "report_date")


def upsert_reports(
    feed: DataFrame, points: DataFrame, output: Location, interval: str | None = None
) -> QueryHandle:
    """Seed the ``reports`` table from ``points``, then upsert the latest message for each report.

    The table deduplicates messages on read, so the query is stateless and a batch does not need
    to look up existing rows.
    """
    messages = clean_signals(feed).select(*points.columns, *MESSAGE_RECENCY)
    table = UpsertTable(
        output / "reports", messages.schema, REPORT_KEY, MESSAGE_RECENCY
    )
    null_cols = {
        name: F.lit(None).cast(messages.schema[name].dataType)
        for name in MESSAGE_RECENCY
    }
    table.seed(clean_signals(points).withColumns(null_cols))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_rows(batch_df, REPORT_KEY, MESSAGE_RECENCY), batch_id)

    query = start(
        messages.writeStream.foreachBatch(upsert_batch), output, "reports", interval
    )
    return QueryHandle(query, lambda: table.read().drop("received_at"))


def maintain_features(
    reports: DataFrame, output: Location, interval: str | None = None
) -> QueryHandle:
    """Maintain each vessel's basic features in the ``features`` table, regardless of arrival order.

    Runs the batch aggregation incrementally. State has a fixed size per vessel, and each
    micro-batch upserts only the affected vessels.
    """
    features = compute_track_features(reports, BASIC)
    table = UpsertTable(output / "features", features.schema, ["ship"])
    writer = features.writeStream.outputMode("update").foreachBatch(table.upsert)
    return QueryHandle(start(writer, output, "features", interval), table.read)


def maintain_daily_activity(
    feed: DataFrame, output: Location, interval: str | None = None
) -> QueryHandle:
    """Maintain each vessel's daily counts of working and idle reports in the ``days`` table.

    The query is stateless; the ``messages`` table stores the latest message for each report. Both
    tables are bucketed by ship and track segment (``stretch``), so a batch reads only the affected
    buckets, however long the track. Each batch upserts its messages and the days that its reports
    move into or out of. Those days are recomputed from scratch, so rounding errors do not
    accumulate and replays are idempotent.
    """
    segment = F.expr(f"seq div {STRETCH_REPORTS} AS stretch")
    dated_df = with_calendar(clean_signals(feed))
    incoming_df = dated_df.select(
        *REPORT_KEY, segment, "report_date", "v", *MESSAGE_RECENCY
    )
    messages_table = BucketedTable(
        output / "messages",
        incoming_df.schema,
        STRETCH,
        keys=REPORT_KEY,
        recency=MESSAGE_RECENCY,
    )
    daily_schema = _compute_updated_daily_counts(
        messages_table.read([]), messages_table.read([])
    ).schema
    daily_table = BucketedTable(
        output / "days",
        daily_schema,
        STRETCH,
        keys=DAILY_KEY,
        is_deletion="n_reports = 0",
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Update the daily counts first: replacing a message loses the report's previous date.
        daily_table.upsert(
            _compute_updated_daily_counts(messages_table.beside(batch_df), batch_df)
        )
        messages_table.upsert(get_latest_rows(batch_df, REPORT_KEY, MESSAGE_RECENCY))

    def read_daily_activity() -> DataFrame:
        agg_exprs = {name: f"sum({name})" for name in ("n_reports", "n_work", "n_idle")}
        agg_exprs["v_work_mean"] = "try_divide(sum(v_work_sum), sum(n_work))"
        return (
            daily_table.read()
            .groupBy("ship", "report_date")
            .agg(*as_columns(agg_exprs))
        )

    return QueryHandle(
        start(
            incoming_df.writeStream.foreachBatch(upsert_batch), output, "days", interval
        ),
        read_daily_activity,
    )


def _compute_updated_daily_counts(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Recompute counts, possibly zero, for the current and previous dates of the batch's reports.

    ``existing_df`` contains the stored messages for the track segments in the batch.
    """
    combined_df = existing_df.selectExpr("*", "false AS is_new").unionByName(
        batch_df.selectExpr("*", "true AS is_new")
    )
    latest_df = combined_df.groupBy(*REPORT_KEY, "stretch").agg(
        F.max_by(F.struct("report_date", "v"), F.struct(*MESSAGE_RECENCY)).alias(
            "newest"
        ),
        F.expr("max(report_date) FILTER (WHERE NOT is_new) AS former_date"),
        F.bool_or("is_new").alias("is_new"),
    )
    unpivoted_df = latest_df.selectExpr(
        *STRETCH,
        "is_new",
        """stack(2, newest.report_date, newest.v, true, if(is_new, former_date, NULL), NULL, false)
            AS (report_date, v, is_counted)""",
    )
    work_speed, idle_speed = speed_by_regime("v").values()
    agg_exprs = {
        "n_reports": "count_if(is_counted)",
        "n_work": f"count({work_speed})",
        "n_idle": f"count({idle_speed})",
        "v_work_sum": f"sum({work_speed})",
        "has_changed": "bool_or(is_new)",
    }
    by_day = unpivoted_df.filter("report_date IS NOT NULL").groupBy(*DAILY_KEY)
    return by_day.agg(*as_columns(agg_exprs)).filter("has_changed").drop("has_changed")
