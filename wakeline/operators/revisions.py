"""Deduplicate reports and tracks by keeping their latest delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.skew import lookup_join

REPORT_KEY = ("ship", "seq")

# Order by delivery time, breaking ties by the highest id.
MESSAGE_RECENCY = ("received_at", "msg_id")
FILE_RECENCY = ("delivered_at", "file_id")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")


def get_latest_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows tied for the highest ``order_by`` values for each key."""
    latest = get_latest_rows(df.select(*keys, *order_by).distinct(), keys, order_by)
    return lookup_join(df, latest, [*keys, *order_by], "left_semi")


def get_latest_tracks(points: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the points from each ship's latest labelled file and latest unlabelled file.

    ``manifest`` maps each ``file_id`` to its ``delivered_at`` time.
    """
    join_keys = ["labelled", "ship", "file_id"]
    files = (
        points.select(*join_keys)
        .distinct()
        .join(manifest.select(*FILE_RECENCY), "file_id")
    )
    latest_files = get_latest_rows(files, ["labelled", "ship"], FILE_RECENCY).select(
        *join_keys
    )
    return lookup_join(points, latest_files, join_keys, "left_semi")
