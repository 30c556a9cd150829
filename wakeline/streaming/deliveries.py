"""Streaming ingestion and classification of delivered track files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.gear import gear_label
from wakeline.functions.scores import class_column_names
from wakeline.functions.statistics import first_values
from wakeline.learning.classifier import GearClassifier
from wakeline.operators.revisions import FILE_RECENCY, get_latest_rows
from wakeline.operators.track_lines import (
    parse_valid_points,
    route_lines,
    select_routed_points,
    split_lines,
)
from wakeline.sources.stored_tables import UpsertTable
from wakeline.storage import Location
from wakeline.streaming.running import QueryHandle, start


def ingest_deliveries(
    deliveries: DataFrame, output: Location, interval: str | None = None
) -> QueryHandle:
    """Append each delivery's lines to the two point tables or the quarantine table, exactly once.

    All three are stored under ``streamed``. The query is stateless and needs no shuffle. Spark's
    file sink logs each batch's files, so readers never see duplicate or partial output.
    """
    routed_df = route_lines(split_lines(deliveries))
    path = (output / "streamed").uri
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("table")
        .option("path", path)
    )
    query = start(writer, output, "streamed", interval)
    reader = output.spark.read.schema(routed_df.schema)
    return QueryHandle(query, lambda: select_routed_points(reader.parquet(path)))


def classify_deliveries(
    deliveries: DataFrame,
    classifier: GearClassifier,
    output: Location,
    interval: str | None = None,
) -> QueryHandle:
    """Upsert the prediction for each vessel's latest file into the ``verdicts`` table.

    Each file contains a complete track, so batches are independent. ``label`` is the gear type
    declared in the file, if any; it is kept for comparison and is never a model input.
    """
    points = parse_valid_points(split_lines(deliveries), "delivered_at")
    points = points.withColumn("label", gear_label(F.col("type"), classifier.classes))
    keys = ["ship", *FILE_RECENCY]
    extra_aggs = {"n_points": "count(*)", **first_values(["label"])}
    score_exprs = [
        f"0D AS {name}" for name in class_column_names("p", len(classifier.classes))
    ]
    schema = points.selectExpr(
        *keys, "0L AS n_points", "label", *score_exprs, "type AS pred"
    ).schema
    predictions_table = UpsertTable(output / "verdicts", schema, ["ship"], FILE_RECENCY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.classify(batch_df, keys, extra_aggs)
        predictions_table.upsert(
            get_latest_rows(scored_df, ["ship"], FILE_RECENCY), batch_id
        )

    query = start(
        points.writeStream.foreachBatch(upsert_batch), output, "verdicts", interval
    )
    return QueryHandle(query, lambda: predictions_table.read().drop("delivered_at"))
