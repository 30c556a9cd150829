"""Helpers for joining decisions back to documents and joining wide lookups on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.skew import lookup_join


def document_key() -> Column:
    """Return a non-null 128-bit join key derived from ``doc_id`` and ``text``.

    Duplicate rows share a key. Rows with different text do not, even if their ids match or are null.
    """
    return F.struct(
        F.xxhash64("doc_id").alias("of_id"), F.xxhash64("text").alias("of_text")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left join it with ``decisions``.

    ``decisions`` must have one row per ``key``. The struct prevents column name collisions.
    """
    packed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return lookup_join(packed, decisions, ["key"])


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``key``, salting by ``salt_by`` to spread hot keys across partitions.

    Each lookup row is replicated only for the salts that occur with its key, and nothing is
    broadcast, so this suits lookup tables with wide rows.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup = (
        salted.select(key, "salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, "salt"], how).drop("salt")
