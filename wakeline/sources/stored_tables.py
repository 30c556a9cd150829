"""Parquet tables with merge-on-read upserts.

Each upsert writes only its own rows as the next numbered batch, which becomes visible on commit.
Upserts are therefore atomic and idempotent, and do not rewrite unchanged rows. Reads deduplicate
to the latest row per key. A table supports one writer at a time.

    seed/       the table's initial rows
    changes/N/  batch N
    merged/     a compaction of all batches up to some N, which are then no longer read and expire
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wakeline.limits import RETAINED_VERSIONS
from wakeline.operators.revisions import get_latest_groups, get_latest_rows
from wakeline.operators.skew import lookup_join
from wakeline.storage import Location, delete_owned_folders

COMPACTION_INTERVAL = 32

_COMPACTED_BATCHES = "_batches"


class UpsertTable:
    """A table with one row per key.

    Upserted rows always override seed rows. Among upserted rows, the one with the highest
    ``recency`` values is kept, with ties going to the later batch.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        recency: Sequence[str] = (),
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self._recency = [*recency, "batch"]
        self._merge_every = merge_every

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table is already seeded."""
        if not (self.location / "seed").current():
            (self.location / "seed").write_table(df.select(*self.schema.names))

    def upsert(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored.

        Streaming queries pass their batch ID so that a replayed batch is not written twice.
        """
        active_paths, next_batch = self._live_changes()
        batch = next_batch if batch is None else batch
        batch_dir = self.location / "changes" / str(batch)
        if batch > next_batch:
            raise FileNotFoundError(f"{self.location.uri} lacks batch {next_batch}")
        if batch < next_batch:
            # A replayed batch must still be executed to advance the streaming state.
            df.write.format("noop").mode("append").save()
            return batch_dir.read_table(self.schema)

        if len(active_paths) >= self._merge_every:
            with (self.location / "merged").new_version() as compacted:
                self._resolve(active_paths).sortWithinPartitions(
                    *self.keys
                ).write.parquet(compacted.uri)
                (compacted / _COMPACTED_BATCHES).write_text(str(batch))
        batch_df = df.select(
            *self.schema.names, F.lit(batch).cast("long").alias("batch")
        )
        batch_dir = (self.location / "changes").new_child(batch_dir.name)
        stored_df = batch_dir.write_table(batch_df.sortWithinPartitions(*self.keys))
        delete_owned_folders(self.unreachable())
        return stored_df.drop("batch")

    def unreachable(self) -> list[Location]:
        """Return the compacted batch folders that no retained table version needs."""
        changes_dir = self.location / "changes"
        compactions = (self.location / "merged").snapshots()
        if not compactions:
            return []
        oldest_retained = self._live_changes()[1] - RETAINED_VERSIONS.of(
            self.location.spark
        )
        batch_counts = (
            int((version / _COMPACTED_BATCHES).read_text()) for version in compactions
        )
        cutoff = max(
            (count for count in batch_counts if count <= oldest_retained), default=0
        )
        return [
            changes_dir / name
            for name in changes_dir.names("[0-9]*")
            if int(name) < cutoff
        ]

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scans."""
        changes_df = self._resolve(self._live_changes()[0]).select(*self.schema.names)
        if not (self.location / "seed").current():
            return changes_df
        unchanged_df = self._without(
            (self.location / "seed").read_table(self.schema), changes_df
        )
        return unchanged_df.unionByName(changes_df).select(*self.schema.names)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.keys, self._recency)

    def _without(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return df.join(changes_df, self.keys, "left_anti")

    def _live_changes(self) -> tuple[list[str], int]:
        """Return the paths of the latest compaction and later batches, and the next batch ID."""
        paths, batch = [], 0
        if compacted := (self.location / "merged").current():
            paths = [compacted.uri]
            batch = int((compacted / _COMPACTED_BATCHES).read_text())
        while batch_dir := (self.location / "changes" / str(batch)).current():
            paths, batch = [*paths, batch_dir.uri], batch + 1
        return paths, batch

    def _resolve(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        df = self.location.spark.read.schema(schema).parquet(*paths)
        return self._newest(df) if len(paths) > 1 else df


class GroupedUpsertTable(UpsertTable):
    """A table with multiple rows per key, such as a vessel's track, replaced as a group."""

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_groups(df, self.keys, self._recency)

    def _without(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return lookup_join(
            df, changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
