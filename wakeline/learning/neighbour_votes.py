"""k-nearest-neighbour (k-NN) classification of vessels by gear type."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arrays import from_matrix, to_lists, to_matrix
from wakeline.functions.formulas import as_columns
from wakeline.functions.gear import N_CLASSES
from wakeline.learning.draws import bootstrap_counts
from wakeline.learning.validation import (
    fold_numbers,
    filter_labelled,
    expand_probabilities,
    with_fit_folds,
)
from wakeline.operators.ensembles import count_votes
from wakeline.operators.neighbours import NeighbourIndex, nearest_neighbours
from wakeline.operators.reports import VESSEL_KEY
from wakeline.workspace import materialize


def build_labelled_index(
    vessels: DataFrame, leaf_rows: int, k: int = 5
) -> NeighbourIndex:
    """Build an index of the labelled vessels that returns each ``neighbour`` with its ``label``."""
    candidates = filter_labelled(vessels).selectExpr(
        "ship AS neighbour", "label", "features"
    )
    return NeighbourIndex.build(candidates, k, leaf_rows)


def neighbour_vote(neighbours: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return each ship's labelled neighbours, their vote counts and the winning class."""
    agg_exprs = {
        "neighbours": "sort_array(collect_list(struct(rank, neighbour))).neighbour",
        "max_distance": "max(distance)",
    }
    return count_votes(
        neighbours,
        ["ship"],
        F.col("label"),
        *as_columns(agg_exprs),
        n_classes=n_classes,
    )


class BaggingParams(NamedTuple):
    """Parameters for an ensemble of ``n_samples`` k-NN classifiers, one per bootstrap sample."""

    k: int = 5
    n_samples: int = 10
    seed: int = 0
    n_classes: int = N_CLASSES


def bagged_neighbour_fold_scores(
    vessels: DataFrame, params: BaggingParams = BaggingParams(), depth: int = 40
) -> DataFrame:
    """Compute out-of-fold scores for a learning table by averaging bagged k-NN vote fractions.

    A bootstrap sample is just a count per vessel, so all folds and samples share one search for
    ``depth`` neighbours. Each scans a vessel's neighbour list until the counts add up to k. If the
    list is exhausted first, the search is retried for that vessel without the held-out fold. Only
    if that also falls short is each of the fold's samples searched separately for its k nearest,
    which replicates the candidates per sample. The result matches a full search of every sample,
    and the length of the neighbour lists does not grow with the dataset.
    """
    folds = fold_numbers(vessels)
    # Hash the IDs to break ties evenly across folds, since folds may be assigned in ID order.
    candidates = filter_labelled(vessels).selectExpr(
        "xxhash64(ship) neighbour",
        "label neighbour_label",
        "fold neighbour_fold",
        "features",
    )

    initial_neighbours = nearest_neighbours(
        vessels.select(*VESSEL_KEY, "features"), candidates, depth
    )
    queries = with_fit_folds(vessels, folds)
    scores = materialize(
        _score_bootstrap_samples(queries, initial_neighbours, VESSEL_KEY, depth, params)
    )
    incomplete, keys = scores.filter("NOT complete"), [*VESSEL_KEY, "fit_fold"]
    if incomplete.isEmpty():
        return scores.drop("complete")

    pending = materialize(queries.join(incomplete, keys, "left_semi"))
    neighbours = _nearest_in_other_folds(pending, candidates, folds, depth)
    retry_scores = materialize(
        _score_bootstrap_samples(pending, neighbours, keys, depth, params)
    )
    scores, incomplete = scores.filter("complete").unionByName(
        retry_scores
    ), retry_scores.filter("NOT complete")
    incomplete_folds = [
        row.fit_fold for row in incomplete.select("fit_fold").distinct().collect()
    ]
    if not incomplete_folds:
        return scores.drop("complete")

    pending = materialize(pending.join(incomplete, keys, "left_semi"))
    neighbours = _nearest_in_samples(pending, candidates, incomplete_folds, params)
    # A row that is still incomplete has a sample of fewer than k vessels, all of which have voted.
    fallback_scores = _score_bootstrap_samples(
        pending, neighbours, keys, params.k * params.n_samples, params
    )
    return scores.filter("complete").unionByName(fallback_scores).drop("complete")


def _nearest_in_other_folds(
    pending: DataFrame, candidates: DataFrame, folds: Sequence[int], depth: int
) -> DataFrame:
    """Find the ``depth`` nearest neighbours in each other fold, per vessel and ``fit_fold``."""
    search_fold = F.explode(F.lit(list(folds))).alias("searched")
    queries = pending.select(*VESSEL_KEY, "fit_fold", "features", search_fold).filter(
        "searched != fit_fold"
    )
    fold_candidates = candidates.withColumn("searched", F.col("neighbour_fold"))
    return nearest_neighbours(queries, fold_candidates, depth, within="searched")


def _nearest_in_samples(
    pending: DataFrame,
    candidates: DataFrame,
    folds: Sequence[int],
    params: BaggingParams,
) -> DataFrame:
    """Find each vessel's k nearest neighbours in every bootstrap sample of its ``fit_fold``."""
    k, n_samples, seed, _ = params
    sample_ids = np.array(
        [fold * n_samples + sample for fold in folds for sample in range(n_samples)]
    )

    def assign_samples(ids: pa.Array, neighbour_folds: pa.Array) -> pa.Array:
        counts = [
            bootstrap_counts(ids.to_numpy(), seed, *divmod(n, n_samples))
            for n in sample_ids
        ]
        in_sample = (np.transpose(counts) > 0) & (
            neighbour_folds.to_numpy()[:, None] != sample_ids // n_samples
        )
        return to_lists(sample_ids[np.nonzero(in_sample)[1]], in_sample.sum(axis=1))

    samples = F.arrow_udf(assign_samples, "array<long>")("neighbour", "neighbour_fold")
    fold_samples = f"sequence(fit_fold * {n_samples}, (fit_fold + 1) * {n_samples} - 1)"
    queries = pending.selectExpr(
        *VESSEL_KEY, "fit_fold", "features", f"explode({fold_samples}) AS sample"
    )
    sample_candidates = candidates.withColumn("sample", F.explode(samples))
    return nearest_neighbours(queries, sample_candidates, k, within="sample")


def _score_bootstrap_samples(
    vessels: DataFrame,
    neighbours: DataFrame,
    keys: Sequence[str],
    width: int,
    params: BaggingParams,
) -> DataFrame:
    """Score each vessel and ``fit_fold``. A row is ``complete`` if every sample casts k votes."""
    k, n_samples, seed, n_classes = params

    def average_votes(
        fit_fold: pa.Array, ids: pa.Array, labels: pa.Array, neighbour_folds: pa.Array
    ) -> pa.Array:
        fit_folds = fit_fold.to_numpy()
        neighbour_ids = to_matrix(ids)
        one_hot_labels = np.eye(n_classes)[to_matrix(labels)]
        in_training = to_matrix(neighbour_folds) != fit_folds[:, None]
        vote_totals = np.zeros((len(fit_folds), n_classes))
        is_complete = np.ones(len(fit_folds), bool)
        counts = np.empty(neighbour_ids.shape, int)
        for sample in range(n_samples):
            for fold in np.unique(fit_folds).tolist():
                fold_mask = fit_folds == fold
                counts[fold_mask] = bootstrap_counts(
                    neighbour_ids[fold_mask], seed, fold, sample
                )
            cum_counts = np.minimum((counts * in_training).cumsum(axis=1), k)
            votes = np.einsum(
                "vn,vnc->vc", np.diff(cum_counts, axis=1, prepend=0), one_hot_labels
            )
            # An empty sample votes equally for all classes.
            votes[cum_counts[:, -1] == 0] = 1
            vote_totals += k * votes / votes.sum(axis=1, keepdims=True)
            is_complete &= cum_counts[:, -1] == k
        columns = [from_matrix(vote_totals / (k * n_samples)), pa.array(is_complete)]
        return pa.StructArray.from_arrays(columns, ["shares", "complete"])

    fields = ["neighbour", "neighbour_label", "neighbour_fold"]
    neighbour_list = F.sort_array(F.collect_set(F.struct("distance", *fields))).alias(
        "list"
    )
    # Pad the lists to ``width`` with placeholders in the held-out fold, so they never vote.
    padded_cols = (
        F.expr(
            f"slice(ifnull(list.{name}, array()) || array_repeat({fill}, {width}), 1, {width})"
        )
        for name, fill in zip(fields, ["0L", "0", "fit_fold"])
    )
    vote_udf = F.arrow_udf(
        average_votes, "struct<shares: array<double>, complete: boolean>"
    )
    joined = vessels.drop("features").join(
        neighbours.groupBy(*keys).agg(neighbour_list), list(keys), "left"
    )
    scored = joined.withColumn("result", vote_udf("fit_fold", *padded_cols))
    return expand_probabilities(
        scored.select("*", "result.*").drop("list", "result"), n_classes
    )
