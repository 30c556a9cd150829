"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.storage import Location


@dataclass(frozen=True)
class QueryHandle:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def start(
    writer: DataStreamWriter, output: Location, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``output``.

    Triggers every ``interval``, e.g. ``"1 minute"``. If None, processes available data and stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint_dir = output / "progress" / name
    return (
        writer.option("checkpointLocation", checkpoint_dir.uri)
        .trigger(**trigger)
        .start()
    )
