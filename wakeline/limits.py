"""Size thresholds that select an operator's execution strategy.

Limits never affect results. Each one chooses between a cheap plan for data verified to fit and a
partitioned plan for anything larger. All can be overridden in the Spark session config.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session config setting and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows in a group (a track, class or model) that is processed without splitting.
MAX_GROUP_ROWS = Limit("spark.wakeline.maxGroupRows", 65_536)

# Maximum vessels per shard when training a boosted model. A task loads one shard at a time.
MAX_SHARD_ROWS = Limit("spark.wakeline.maxShardRows", 262_144)

# Maximum concurrent tasks holding vessels for boosting. Larger fits make one pass per tree level.
MAX_TEAM_TASKS = Limit("spark.wakeline.maxTeamTasks", 32)

# Maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES = Limit("spark.wakeline.maxBroadcastBytes", 32 * 2**20)

# Maximum size of a track file that is read without splitting.
MAX_WHOLE_FILE_BYTES = Limit("spark.wakeline.maxWholeFileBytes", 16 * 2**20)

# Number of recent output versions to retain, so that a refresh does not break active readers.
RETAINED_VERSIONS = Limit("spark.wakeline.keptVersions", 3)

# Initial number of buckets in a bucketed table.
TABLE_BUCKETS = Limit("spark.wakeline.tableBuckets", 32)

# Maximum bucket size before splitting; an update reads every bucket it affects.
MAX_BUCKET_BYTES = Limit("spark.wakeline.maxBucketBytes", 256 * 2**20)
