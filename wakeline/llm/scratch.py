"""Temporary tables in the cluster's shared directory, deleted when an operator finishes."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wakeline.storage import Location
from wakeline.workspace import new_shared_path


class ScratchDirectory:
    """Context manager for a temporary directory. Results used after exit must be materialized."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = Location(spark, new_shared_path(spark, purpose))
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        filesystem, path = self._folder.resolve()
        filesystem.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back to truncate lineage and get size statistics."""
        location = self._folder / str(next(self._numbers))
        df.write.parquet(location.uri)
        return df.sparkSession.read.schema(df.schema).parquet(location.uri)
