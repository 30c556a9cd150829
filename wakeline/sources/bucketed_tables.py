"""Hash-bucketed, merge-on-read Parquet tables with bucket pruning and low write amplification.

An upsert appends a *run* to each affected bucket, and reads return the latest row per key. Runs are
compacted once the newer ones add up to the size of an older one, so a bucket has few runs and a row
is rewritten a logarithmic number of times. A bucket that exceeds ``MAX_BUCKET_BYTES`` is split on
additional hash bits, as in extendible hashing, so the bucket count grows with the table.

Each version stores only the runs it wrote, plus an index of all live runs. A version becomes
visible only when complete, so an interrupted write never exposes a partial change. Runs that no
snapshot references are garbage collected. Concurrent writers are not supported.

    v000007/bucket=12/   the run that version 7 wrote for bucket 12
    v000007/_index.json  the split buckets, and the runs of the remaining buckets
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wakeline.limits import MAX_BUCKET_BYTES, TABLE_BUCKETS
from wakeline.operators.revisions import get_latest_rows
from wakeline.storage import Location, delete_owned_folders

# Minimum number of runs that justifies a compaction.
RUNS_PER_COMPACTION = 4

_INDEX_FILE = "_index.json"

# Column that records which table version wrote each row.
_VERSION = "_version"


class Run(NamedTuple):
    """A batch of rows in one bucket, unique by key.

    ``is_from_split`` marks the initial run of a bucket created by a split.
    """

    version: str
    n_bytes: int
    is_from_split: bool


def count_retained_runs(runs: Sequence[Run]) -> int:
    """Return how many of a bucket's runs, oldest first, do not need compaction."""
    sizes = [run.n_bytes for run in runs]
    starts = range(len(runs) - RUNS_PER_COMPACTION + 1)
    return next((n for n in starts if sizes[n] <= sum(sizes[n + 1 :])), len(runs))


@dataclass
class BucketIndex:
    """Index of a table's buckets and their runs.

    A level with ``width`` buckets assigns rows by hash modulo ``width``. The first level has
    ``n_buckets`` buckets and each further level doubles that. Bucket IDs continue across levels.
    """

    n_buckets: int
    split: list[int] = field(default_factory=list)
    runs: dict[int, list[Run]] = field(default_factory=dict)

    @classmethod
    def load(cls, version: Location) -> Self:
        """Load the index of a table version."""
        index_json = (version / _INDEX_FILE).read_json()
        runs = {
            int(n): [Run(*run) for run in runs]
            for n, runs in index_json["runs"].items()
        }
        return cls(index_json["n_buckets"], index_json["split"], runs)

    def bucket_of(self, hash_col: Column) -> Column:
        """Map a hash to its bucket, descending the levels until it reaches an unsplit bucket."""
        split_by_width = defaultdict(list)
        for bucket in self.split:
            split_by_width[self._width(bucket)].append(bucket)
        candidates = []
        for level in range(len(split_by_width) + 1):
            width = self.n_buckets << level
            bucket = F.pmod(hash_col, F.lit(width)) + (width - self.n_buckets)
            candidates.append(F.when(~bucket.isin(split_by_width[width]), bucket))
        return F.coalesce(*candidates).alias("bucket")

    def divide(self, bucket: int, n_levels: int) -> list[int]:
        """Split a bucket ``n_levels`` deep and return the empty leaf buckets that replace it."""
        self.runs.pop(bucket, None)
        leaves = [bucket]
        for _ in range(n_levels):
            self.split += leaves
            leaves = [n + side * self._width(n) for n in leaves for side in (1, 2)]
        return leaves

    def _width(self, bucket: int) -> int:
        return self.n_buckets << ((bucket // self.n_buckets + 1).bit_length() - 1)


class BucketedTable:
    """A table with primary key ``keys``, hash-bucketed on the ``bucket_by`` columns.

    ``keys`` defaults to ``bucket_by`` and must functionally determine it. For each key, the row
    with the highest ``recency`` values is kept, with ties broken by the latest write. A row that
    matches the SQL predicate ``is_deletion`` is a tombstone that deletes its key. A new table
    starts with ``n_buckets`` buckets.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        bucket_by: Sequence[str],
        n_buckets: int = 0,
        keys: Sequence[str] = (),
        recency: Sequence[str] = (),
        is_deletion: str = "false",
    ) -> None:
        self.location, self.schema = location, schema
        self._by = list(bucket_by)
        self._keys = list(keys or bucket_by)
        self._recency = [*recency, _VERSION]
        self._n_buckets = n_buckets or TABLE_BUCKETS.of(location.spark)
        self._is_live = ~F.expr(is_deletion).eqNullSafe(True)

    def index(self) -> BucketIndex:
        """Load the current bucket index, or return an empty one for a new table."""
        current = self.location.current()
        return BucketIndex.load(current) if current else BucketIndex(self._n_buckets)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets that ``rows`` hash to."""
        return [
            n for (n,) in rows.select(self._bucket(self.index())).distinct().collect()
        ]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of ``buckets`` (default: all) without listing other buckets' files.

        Only buckets with multiple runs are shuffled.
        """
        runs_by_bucket = self._runs_of(buckets)
        rows = self._scan(
            {n: runs for n, runs in runs_by_bucket.items() if len(runs) == 1}
        )
        if multi_run := {
            n: runs for n, runs in runs_by_bucket.items() if len(runs) > 1
        }:
            rows = rows.unionByName(self._newest(self._scan(multi_run)))
        return rows.filter(self._is_live).select(*self.schema.names)

    def beside(self, rows: DataFrame) -> DataFrame:
        """Return the current rows that match ``rows`` on the bucket columns. Nulls never match."""
        stored_df = self._scan(self._runs_of(self.buckets_of(rows)))
        matched_df = stored_df.join(
            rows.select(*self._by).distinct(), self._by, "left_semi"
        )
        return self._newest(matched_df).filter(self._is_live).select(*self.schema.names)

    def upsert(self, rows: DataFrame) -> None:
        """Idempotently insert, update or delete ``rows``, which must be unique by key."""
        self._tidy(self._commit(self.index(), rows))

    def replace(self, buckets: Collection[int], rows: DataFrame) -> None:
        """Overwrite ``buckets`` with ``rows``, which must all belong to those buckets."""
        index = self.index()
        for bucket in buckets:
            index.runs.pop(bucket, None)
        self._tidy(self._commit(index, rows))

    def unreachable(self) -> list[Location]:
        """List runs that no snapshot references, or their whole version if it has no live runs."""
        live_by_version = defaultdict(set)
        unreferenced = []
        for snapshot in self.location.snapshots():
            for bucket, runs in BucketIndex.load(snapshot).runs.items():
                for run in runs:
                    live_by_version[run.version].add(f"bucket={bucket}")
        for version in self.location.superseded():
            if live := live_by_version[version.name]:
                unreferenced += [
                    version / name for name in set(version.names("bucket=*")) - live
                ]
            else:
                unreferenced.append(version)
        return unreferenced

    def _tidy(self, buckets: Collection[int]) -> None:
        """Compact or split the given buckets as needed, in a single additional version."""
        index = self.index()
        max_bytes = max(MAX_BUCKET_BYTES.of(self.location.spark), 1)
        to_rewrite = {}
        new_buckets = set()
        partially_compacted = []
        for bucket in buckets:
            runs = index.runs[bucket]
            n_bytes = sum(run.n_bytes for run in runs)
            n_retained = count_retained_runs(runs)
            # If a bucket is still oversized after a split, wait until it doubles before retrying.
            if n_bytes > max(max_bytes, 2 * runs[0].n_bytes * runs[0].is_from_split):
                to_rewrite[bucket] = runs
                new_buckets.update(
                    index.divide(bucket, (n_bytes // max_bytes).bit_length())
                )
            elif n_retained < len(runs):
                to_rewrite[bucket], index.runs[bucket] = (
                    runs[n_retained:],
                    runs[:n_retained],
                )
                if n_retained:
                    partially_compacted.append(bucket)
        if to_rewrite:
            # Retain a tombstone as long as an older run may contain its key.
            should_retain = self._is_live | self._bucket(index).isin(
                partially_compacted
            )
            self._commit(
                index,
                self._newest(self._scan(to_rewrite)).filter(should_retain),
                new_buckets,
            )

    def _commit(
        self, index: BucketIndex, rows: DataFrame, new_buckets: Collection[int] = ()
    ) -> list[int]:
        """Write ``rows`` as new runs, save the updated ``index`` and return the buckets written."""
        with self.location.new_version(is_whole=False) as version:
            version_col = F.lit(version.name).alias(_VERSION)
            bucketed_df = rows.select(
                *self.schema.names, version_col, self._bucket(index)
            )
            sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *self._keys
            )
            sorted_df.write.parquet(version.uri, partitionBy="bucket")
            written_buckets = [
                int(name.removeprefix("bucket=")) for name in version.names("bucket=*")
            ]
            for n in written_buckets:
                run = Run(
                    version.name, (version / f"bucket={n}").size(), n in new_buckets
                )
                index.runs.setdefault(n, []).append(run)
            (version / _INDEX_FILE).write_json(vars(index))
        delete_owned_folders(self.unreachable())
        return written_buckets

    def _bucket(self, index: BucketIndex) -> Column:
        return index.bucket_of(F.xxhash64(*self._by))

    def _runs_of(self, buckets: Collection[int] | None) -> dict[int, list[Run]]:
        runs = self.index().runs
        return runs if buckets is None else {n: runs[n] for n in buckets if n in runs}

    def _scan(self, runs_by_bucket: dict[int, list[Run]]) -> DataFrame:
        paths = [
            f"{run.version}/bucket={n}"
            for n, runs in runs_by_bucket.items()
            for run in runs
        ]
        schema = StructType([*self.schema, StructField(_VERSION, StringType())])
        reader = self.location.spark.read.schema(schema)
        return reader.parquet(*((self.location / path).uri for path in paths))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self._keys, self._recency)
