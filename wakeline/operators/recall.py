"""Calibrate the number of leaves that an approximate neighbour search probes.

With a fixed probe count, recall drops as the fleet grows. An exact search over all candidates
therefore provides the ground truth for a sample of the queries. The *recall* of a probe count is
the fraction of their true neighbours that lie in the probed leaves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.formulas import as_columns, double_literal
from wakeline.operators.neighbours import NeighbourIndex
from wakeline.workspace import materialize

# Initial probe counts, and the multipliers applied to the largest until the target recall is met.
_FIRST_PROBES = (1, 2, 3, 4, 6, 8, 12, 16)
_FACTORS = (1.5, 2, 3, 4)

# The sample recall must exceed the target by this many standard errors.
_STANDARD_ERRORS = 3


def calibrate_probes(
    index: NeighbourIndex, queries: DataFrame, recall: float, sample_rows: int = 1_000
) -> DataFrame:
    """Estimate ``recall`` per ``probes`` value on a random sample of about ``sample_rows`` queries.

    ``least_recall`` is a lower confidence bound for the sample of size ``n_queries``. ``is_chosen``
    flags the smallest probe count whose bound meets the target ``recall``; probing every leaf
    always meets it. The result is empty if there are no queries or no candidates.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    keys = queries.drop("features").columns
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(max(queries.count(), 1)))
    sample = materialize(queries.filter(hash_bucket < sample_rows))
    ground_truth = materialize(index.exact(sample).select(*keys, "cell"))

    std_error = "ifnull(stddev_samp(share), 0) / sqrt(count(*))"
    recall_aggs = {"n_queries": "count(*)", "recall": "avg(share)"}
    recall_aggs["least_recall"] = f"avg(share) - {_STANDARD_ERRORS} * {std_error}"
    meets_target, curve, probe_counts = (
        F.expr(f"least_recall >= {double_literal(recall)}"),
        None,
        _FIRST_PROBES,
    )
    while True:
        probes = F.explode(F.lit(list(probe_counts))).alias("probes")
        probed = index.probed_leaves(sample.select("*", probes)).withColumn(
            "hit", F.lit(1)
        )
        hits = ground_truth.select("*", probes).join(
            probed, [*keys, "probes", "cell"], "left"
        )
        query_recall = hits.groupBy("probes", *keys).agg(
            F.expr("count(hit) / count(*) AS share")
        )
        recall_stats = materialize(
            query_recall.groupBy("probes").agg(*as_columns(recall_aggs))
        )
        curve = recall_stats if curve is None else curve.union(recall_stats)
        if recall_stats.agg(F.bool_or(meets_target)).first()[0] in (True, None):
            break
        probe_counts = [int(factor * probe_counts[-1]) for factor in _FACTORS]
    min_probes = F.min(F.when(meets_target, F.col("probes"))).over(
        Window.partitionBy("n_queries")
    )
    return curve.withColumn("is_chosen", F.col("probes") == min_probes)
