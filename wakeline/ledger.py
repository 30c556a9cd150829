"""Durable checkpoints that let an interrupted job resume where it left off.

Each result is stored as a table under a hash of its key and becomes visible only once complete.
Work with a different key never matches it, so entries never need to be invalidated or deleted.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.storage import Location
from wakeline.workspace import materialize

_ENTRY_PREFIX = "entry-"


@dataclass(frozen=True)
class Ledger:
    """Checkpoint store backed by ``folder``. Without a folder, results last only for the session.

    A key is any value fully described by its ``repr``, such as numbers, strings and parameter sets.
    """

    folder: Location | None

    def within(self, namespace: str, *key_parts: object) -> "Ledger":
        """Return a child ledger scoped to ``namespace`` and the key parts its entries share."""
        return Ledger(self.folder and self.folder / f"{namespace}-{_digest(key_parts)}")

    def table(self, key: object, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpointed table for ``key``, building it if no earlier run completed it."""
        if self.folder is None:
            return materialize(build())
        entry = self.folder / f"{_ENTRY_PREFIX}{_digest(key)}"
        return entry.resume_table(repr(key), build)

    def entries(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the rows of all completed tables, excluding those in child ledgers."""
        entry_names = self.folder.names(f"{_ENTRY_PREFIX}*") if self.folder else []
        completed = filter(
            None, ((self.folder / name).current() for name in entry_names)
        )
        return spark.read.schema(schema).parquet(
            *(version.uri for version in completed)
        )


NO_OP_LEDGER = Ledger(None)


def _digest(key: object) -> str:
    return hashlib.sha256(repr(key).encode()).hexdigest()[:20]
