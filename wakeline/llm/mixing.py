"""Mix sources to target weights by pivotal dependent rounding.

A source's target determines the expected copy count of each of its documents, e.g. 1.3. Rounding
the counts independently would accumulate error. Pivotal rounding (Deville and Tillé,
1998) pairs two fractional counts and transfers words between them, at random and without bias,
until one is an integer. The remainder is paired with the next fraction. Small groups run in
parallel and pass their one unresolved fraction up a reduction tree, so no task has to process an
entire source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.joins import document_key, join_decisions
from wakeline.llm.words import count_matches
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

# Average number of unresolved fractions combined in each node of the reduction tree.
FAN_IN = 64


@dataclass(frozen=True)
class Mixture:
    """The target mixture of sources, measured in words.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources are excluded, or a
            list of weights assigned round-robin to the sources in name order, nulls last.
        total_share: Output size as a multiple of the total input word count.
        max_copies: Maximum copies per document. Any shortfall this limit causes for a source is
            redistributed among the other sources by weight.
        seed: Random seed for rounding.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0:
            raise ValueError("there must be weights, and none may be negative")
        if self.total_share < 0 or self.max_copies < 1:
            raise ValueError(
                "total_share must not be negative, and max_copies at least 1"
            )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``text``, ``source``) to sample.

    Returns, for each row, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` and the sampled word count ``taken``. Each source ends up within half a
    document of its target. The plan depends on the rows and the seed, never on the partitioning.

    A null source is treated as a separate source. Null or blank text has size 0 and no copies.
    Duplicate rows are rounded together as one larger document. Empty input yields an empty plan.
    """
    plan = _compute_copy_counts(docs, mixture).withColumn(
        "repeat", F.expr("explode(sequence(1, n_rows))")
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return plan.selectExpr(*columns, "size * copies AS taken")


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mixture``. Copies keep their ``doc_id``."""
    copy_counts = (
        _compute_copy_counts(docs, mixture).filter("copies > 0").select("key", "copies")
    )
    joined = join_decisions(docs, copy_counts, _row_key())
    return joined.select(F.inline(F.array_repeat("doc", "copies")))


def _source_key(source: Column) -> Column:
    """Build a non-null key that sorts by source name, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _row_key() -> Column:
    return document_key().withField("of_source", F.xxhash64("source"))


def _compute_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each distinct row with its ``key``, source statistics and number of ``copies``."""
    doc_sizes = docs.select(
        _row_key().alias("key"), "doc_id", "source", count_matches("text").alias("size")
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    units = units.withColumns(
        {"source_key": _source_key(F.col("source")), "words": F.expr("size * n_rows")}
    )
    sources = materialize(_compute_source_targets(units, mixture))
    max_source_units = sources.agg(F.max("n_units")).first()[0] or 0

    expected_copies = F.expr("if(size = 0, 0D, target / source_size)")
    units = lookup_join(units, sources, ["source_key"]).withColumn(
        "expected", expected_copies
    )
    fractions = units.filter("expected % 1 > 0").selectExpr(
        "source_key",
        "struct(key, double(words) AS words, words * (expected % 1) AS held) AS open",
    )
    rounded_up = _round_fractions(fractions, max_source_units, mixture.seed).withColumn(
        "extra", F.lit(1)
    )
    joined = units.join(rounded_up.hint("merge"), "key", "left")
    return joined.withColumn(
        "copies", F.expr("int(floor(expected)) + ifnull(extra, 0)")
    )


def _compute_source_targets(units: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target``: its weight times a common scale, capped at its capacity.

    Uses water-filling. Sources are sorted in saturation order, and each yields a candidate scale
    that assumes all preceding sources are at capacity. No candidate exceeds the true scale, and
    one equals it. The unpartitioned windows only process one row per source.
    """
    sources = units.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("n_units")
    )
    sources = sources.withColumn("weight", _source_weight(mixture.weights))
    capacity = F.col("source_size") * float(mixture.max_copies)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source_key"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0.0))

    remaining_words = mixture.total_share * F.sum("source_size").over(
        global_window
    ) - sum_preceding(capacity)
    remaining_weight = F.sum("weight").over(global_window) - sum_preceding(
        F.col("weight")
    )
    candidate_scale = F.when(
        F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
    )
    scale = F.coalesce(F.max("guess").over(global_window), F.lit(0.0))
    target = F.least(capacity, F.col("weight") * scale).alias("target")
    return sources.withColumn("guess", candidate_scale).select(
        "source_key", "source_size", "n_units", target
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_source_key(F.lit(name)) for name in weights))
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, F.col("source_key")), F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy("source_key")) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def _round_fractions(
    fractions: DataFrame, max_source_units: int, seed: int
) -> DataFrame:
    """Return the ``key`` of every fraction that is rounded up.

    The ``open`` struct represents the unresolved fraction ``held / words``. Each source's last
    fraction cannot be paired, so it is rounded to the nearest integer.
    """
    n_nodes, rounded_up = max_source_units, []
    while n_nodes > 1:
        n_nodes = -(-n_nodes // FAN_IN)
        node = F.pmod(
            F.xxhash64("open.key", F.lit(seed), F.lit(n_nodes)), F.lit(n_nodes)
        )
        nodes = fractions.groupBy("source_key", node.alias("node")).agg(
            F.sort_array(F.collect_list("open")).alias("entrants")
        )
        level = materialize(
            nodes.select("source_key", _run_pivotal_sampling(seed).alias("result"))
        )
        rounded_up.append(level.select(F.explode("result.raised").alias("key")))
        fractions = level.select("source_key", "result.open")
    last_rounded_up = fractions.filter("2 * open.held >= open.words").select("open.key")
    return reduce(DataFrame.union, rounded_up, last_rounded_up)


def _run_pivotal_sampling(seed: int) -> Column:
    """Reduce a node's ``entrants`` to rounded-up keys (``raised``) and a remainder (``open``)."""

    def pivot(acc: Column, incoming: Column) -> Column:
        current = acc["open"]
        total_words = current["held"] + incoming["held"]
        max_words = F.least(current["words"], total_words)
        min_words = total_words - F.least(incoming["words"], total_words)
        random_bits = F.shiftrightunsigned(
            F.xxhash64(current["key"], incoming["key"], F.lit(seed)), 11
        )
        # This probability preserves the expected word count of both fractions.
        current_gains = (
            random_bits / 2.0**53 * (max_words - min_words)
            < current["held"] - min_words
        )

        def transfer_words(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = F.struct(
                F.array_append(acc["raised"], recipient["key"]).alias("raised"),
                donor.withField("held", total_words - recipient["words"]).alias("open"),
            )
            donor_rounded_down = F.struct(
                acc["raised"].alias("raised"),
                recipient.withField("held", total_words).alias("open"),
            )
            return F.when(
                total_words >= recipient["words"], recipient_rounded_up
            ).otherwise(donor_rounded_down)

        return F.when(current_gains, transfer_words(current, incoming)).otherwise(
            transfer_words(incoming, current)
        )

    key_type = "STRUCT<of_id LONG, of_text LONG, of_source LONG>"
    state_type = f"STRUCT<raised ARRAY<{key_type}>, open STRUCT<key {key_type}, words DOUBLE, held DOUBLE>>"
    initial_state = F.expr("struct(array(), entrants[0])").cast(state_type)
    return F.aggregate(
        F.expr("slice(entrants, 2, size(entrants))"), initial_state, pivot
    )
