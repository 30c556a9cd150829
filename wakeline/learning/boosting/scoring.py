"""Score vessels with fitted forests."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wakeline.functions.arrays import from_matrix, softmax, to_matrix
from wakeline.functions.gear import N_CLASSES
from wakeline.functions.scores import class_column_names
from wakeline.learning.boosting.forests import (
    Forest,
    count_rounds,
    from_stored,
    round_scores,
)
from wakeline.limits import MAX_BROADCAST_BYTES
from wakeline.workspace import materialize

# Approximate number of raw scores computed per chunk.
_CHUNK_SCORES = 100_000

# The forest fields required for scoring.
_TRAVERSAL_FIELDS = (
    "roots",
    "depths",
    "left",
    "feature",
    "threshold",
    "scores",
    "classes",
)

# Takes a forest, feature values and the number of classes, and yields batches of round numbers
# with the cumulative raw scores after each round.
_ScoreFn = Callable[[Forest, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]]


class Scorer:
    """Scores any number of DataFrames with a set of fitted forests.

    Forest sizes are estimated up front. If they fit within the broadcast limit, they are broadcast
    once. Otherwise they are broadcast one group at a time, and each broadcast is destroyed once its
    scores are materialized.

    A vessel with a ``fold`` is scored by the fits that held out that fold, and a vessel without one
    by every fit. Output rows have the input columns except ``features``, plus the fit's ``model``
    and ``fit_fold``.
    """

    def __init__(self, fits_df: DataFrame, n_classes: int = N_CLASSES) -> None:
        self._n_classes = n_classes
        self._groups = _group_by_broadcast_limit(fits_df)
        self._all = _broadcast_fits(fits_df) if len(self._groups) <= 1 else None

    def score_as_lists(self, vessels_df: DataFrame) -> DataFrame:
        """Add the fit's ``best_round`` and array columns of per-class raw ``scores`` and ``probs``."""
        return self._apply(vessels_df, _final_scores).withColumnRenamed(
            "boost_round", "best_round"
        )

    def score(self, vessels_df: DataFrame) -> DataFrame:
        """Add ``best_round``, raw scores ``z0``, ``z1``, ... and probabilities ``p0``, ...."""
        return self._spread(self.score_as_lists(vessels_df))

    def score_every_round(self, vessels_df: DataFrame) -> DataFrame:
        """Return staged predictions: like ``score``, but with one row per ``boost_round``."""
        return self._spread(self._apply(vessels_df, _staged_scores))

    def _spread(self, scored_df: DataFrame) -> DataFrame:
        columns = [
            f"{array_col}[{label}] AS {name}"
            for prefix, array_col in (("z", "scores"), ("p", "probs"))
            for label, name in enumerate(class_column_names(prefix, self._n_classes))
        ]
        return scored_df.selectExpr("*", *columns).drop("scores", "probs")

    def _apply(self, vessels_df: DataFrame, score_fn: _ScoreFn) -> DataFrame:
        output_exprs = [
            f"int(NULL) AS {name}" for name in ("model", "fit_fold", "boost_round")
        ]
        output_exprs += [
            f"CAST(NULL AS ARRAY<DOUBLE>) AS {name}" for name in ("scores", "probs")
        ]
        schema = vessels_df.drop("features").selectExpr("*", *output_exprs).schema
        n_classes = self._n_classes

        def score_with_broadcast(fits: Broadcast) -> DataFrame:
            def score_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for columns in _score_batch(batch, fits.value, score_fn, n_classes):
                        yield pa.record_batch(columns, schema.names)

            return vessels_df.mapInArrow(score_partition, schema)

        def score_and_materialize(group_df: DataFrame) -> DataFrame:
            fits = _broadcast_fits(group_df)
            try:
                return materialize(score_with_broadcast(fits))
            finally:
                fits.destroy()

        if self._all is not None:
            return score_with_broadcast(self._all)
        return reduce(DataFrame.union, map(score_and_materialize, self._groups))


def score_boosted(
    vessels_df: DataFrame, fits_df: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Score a single DataFrame with ``Scorer.score``."""
    return Scorer(fits_df, n_classes).score(vessels_df)


def _group_by_broadcast_limit(fits_df: DataFrame) -> list[DataFrame]:
    """Split fits into groups within the broadcast limit. An oversized fit gets its own group."""
    size_expr = "8L * (3L * size(forest.left) + size(forest.scores))"
    groups, remaining_bytes = [], 0
    for model, fold, n_bytes in sorted(
        fits_df.selectExpr("model", "fold", size_expr).collect()
    ):
        if n_bytes > remaining_bytes:
            groups.append([])
            remaining_bytes = MAX_BROADCAST_BYTES.of(fits_df.sparkSession)
        groups[-1].append(f"array({model}, {fold})")
        remaining_bytes -= n_bytes
    return [
        fits_df.filter(f"array(model, fold) IN ({', '.join(group)})")
        for group in groups
    ]


def _broadcast_fits(fits_df: DataFrame) -> Broadcast:
    forest_expr = (
        f"struct({', '.join(f'forest.{name}' for name in _TRAVERSAL_FIELDS)}) AS forest"
    )
    models, folds, forests = (
        fits_df.selectExpr("model", "fold", forest_expr).toArrow().columns
    )
    fits = zip(models.to_pylist(), folds.to_pylist(), map(from_stored, forests))
    return fits_df.sparkSession.sparkContext.broadcast(list(fits))


def _score_batch(
    batch: pa.RecordBatch,
    fits: list[tuple[int, int, Forest]],
    score_fn: _ScoreFn,
    n_classes: int,
) -> Iterator[list]:
    chunk_size = _CHUNK_SCORES // n_classes + 1
    for model, fold, forest in fits:
        held_out = batch
        if "fold" in batch.schema.names:
            held_out = batch.filter(pc.equal(batch["fold"], fold).fill_null(True))
        for chunk in (
            held_out.slice(start, chunk_size)
            for start in range(0, len(held_out), chunk_size)
        ):
            for rounds, logits in score_fn(
                forest, to_matrix(chunk["features"]), n_classes
            ):
                row_indices = np.tile(np.arange(len(chunk)), len(rounds))
                logits = logits.reshape(-1, n_classes)
                key_columns = np.broadcast_arrays(
                    model, fold, rounds.repeat(len(chunk))
                )
                input_columns = chunk.drop_columns("features").take(row_indices).columns
                yield [
                    *input_columns,
                    *np.array(key_columns, np.int32),
                    from_matrix(logits),
                    from_matrix(softmax(logits)),
                ]


def _iter_round_scores(
    forest: Forest, values: np.ndarray, n_classes: int
) -> Iterator[np.ndarray]:
    """Yield each round's contribution to the raw scores, in chunks of rounds."""
    rounds_per_chunk = _CHUNK_SCORES // (len(values) * n_classes) + 1
    for start in range(0, count_rounds(forest, n_classes), rounds_per_chunk):
        yield round_scores(
            forest, values, range(start, start + rounds_per_chunk), n_classes
        )


def _staged_scores(
    forest: Forest, values: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # Accumulate rounds sequentially, as in training, so vessels in the same leaves tie exactly.
    cumulative, n_rounds = 0.0, 0
    for scores in _iter_round_scores(forest, values, n_classes):
        for contribution in scores:
            cumulative = np.add(cumulative, contribution, out=contribution)
        yield n_rounds + 1 + np.arange(len(scores)), scores
        n_rounds += len(scores)


def _final_scores(
    forest: Forest, values: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rounds, scores in _staged_scores(forest, values, n_classes):
        if rounds[-1] == count_rounds(forest, n_classes):
            yield rounds[-1:], scores[-1:]
