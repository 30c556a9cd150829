"""Train multiple boosted models, such as every fold of every parameter set, on one vessel table.

Vessels are binned and hash-partitioned into shards of bounded size, so the number of tasks per fit
scales with the data. Boosting rounds run in blocks. Each block's trees are grown from sums over all
shards and persisted. The shards then update their scores, and Spark aggregates the learning curves.

Every round trains on the scores of all previous rounds. Results are bitwise identical regardless
of sharding, block size, input partitioning, or which other fits run alongside.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.gear import N_CLASSES
from wakeline.learning.boosting.binning import BIN_SLOTS, Binning, find_thresholds
from wakeline.learning.boosting.fitted import FITTED_SCHEMA, build_fitted_row
from wakeline.learning.boosting.forests import NODE_FIELDS, from_node_rows
from wakeline.learning.boosting.growing import grow_block
from wakeline.learning.boosting.progress import TrainingProgress, compute_block_metrics
from wakeline.learning.boosting.settings import BoostingParams, FitSpec
from wakeline.learning.boosting.shards import DatasetLayout, ShardTable
from wakeline.learning.boosting.teams import (
    best_team_size,
    count_slots,
    tasks_can_access_shared_folder,
)
from wakeline.ledger import NO_OP_LEDGER, Ledger
from wakeline.limits import MAX_SHARD_ROWS, MAX_TEAM_TASKS
from wakeline.workspace import materialize, run_concurrently

# Maximum number of fits that share each pass. Bounds the tree structures sent to its tasks.
FITS_IN_STEP = 128

# Size limits. With many classes or features, shards hold fewer vessels and blocks fewer rounds.
SHARD_BYTES, BLOCK_BYTES = 64 * 2**20, 16 * 2**20

# Maximum factor by which a fit is oversharded to use idle cores. Each extra shard adds histograms.
MAX_SPREAD = 4

# Maximum rounds per block. Multi-shard passes reapply the block's earlier rounds, so use fewer.
BLOCK_ROUNDS, SHARDED_BLOCK_ROUNDS = 256, 8


def fit_boosted(
    labelled: DataFrame,
    fits: Sequence[FitSpec],
    n_classes: int = N_CLASSES,
    ledger: Ledger = NO_OP_LEDGER,
) -> DataFrame:
    """Train ``fits`` on materialized vessels with ``ship``, ``label``, ``fold`` and ``features``.

    Completed blocks are checkpointed to ``ledger``, which must be specific to this dataset, and are
    reused by later calls. The result is materialized and has one row per fit:

    - ``model``, ``fold``, and the training and validation row counts ``n_train`` and ``n_valid``;
    - per-round ``log_loss``, ``error_rate`` and ``macro_f1`` on the held-out fold, and the same
      metrics on the training folds with the prefix ``train_``;
    - ``best_round``, the last round retained (1-based), and ``forest``, the trees up to that round;
    - per-feature ``n_splits``, ``gains`` (loss reduction) and ``covers`` (Hessian sums).
    """
    spark = labelled.sparkSession
    fold_stats = (
        labelled.groupBy("fold").agg(F.count("*"), F.max(F.size("features"))).collect()
    )
    if not fold_stats:
        raise ValueError("there are no labelled vessels to learn from")
    fold_sizes = {fold: n for fold, n, _ in fold_stats}
    n_features = fold_stats[0][2]
    n_vessels = sum(fold_sizes.values())
    shard_rows = min(
        MAX_SHARD_ROWS.of(spark), SHARD_BYTES / (n_features + 8 * n_classes)
    )
    min_shards = math.ceil(n_vessels / shard_rows)
    n_cores = spark.sparkContext.defaultParallelism
    fleet = DatasetLayout(
        n_vessels, n_classes, _count_shards(min_shards, len(fits), n_cores), shard_rows
    )
    fleet = _configure_teams(spark, fleet, fits)
    thresholds = find_thresholds(labelled, map(Binning.of, fits), n_vessels)

    def train_group(group: Sequence[FitSpec]) -> DataFrame:
        shards = ShardTable.deal(labelled, fleet, group, thresholds)
        running, nodes = _train_in_lockstep(
            shards, ledger.within("trees", n_classes, group)
        )
        return materialize(
            _build_fitted_models(nodes, group, running, fleet, fold_sizes, thresholds)
        )

    groups = batched(fits, math.ceil(len(fits) / math.ceil(len(fits) / FITS_IN_STEP)))
    return reduce(DataFrame.union, run_concurrently(spark, train_group, groups))


def _count_shards(min_shards: int, n_fits: int, n_cores: int) -> int:
    """Return the number of shards per fit, using idle cores without adding a wave of tasks."""
    if min_shards == 1:
        return 1
    n_waves = math.ceil(n_fits * min_shards / n_cores)
    return min(n_waves * n_cores // n_fits, MAX_SPREAD * min_shards)


def _configure_teams(
    spark: SparkSession, fleet: DatasetLayout, fits: Sequence[FitSpec]
) -> DatasetLayout:
    """Enable teams where supported, unless training is too short to justify waiting for cores."""
    n_slots = count_slots(spark)
    team_layout = fleet._replace(team_tasks=min(MAX_TEAM_TASKS.of(spark), n_slots))
    has_many_rounds = max(fit.settings.rounds for fit in fits) > SHARDED_BLOCK_ROUNDS
    is_worthwhile = (
        has_many_rounds and best_team_size(team_layout.team_sizes(), 1, n_slots) > 1
    )
    return (
        team_layout
        if is_worthwhile and tasks_can_access_shared_folder(spark)
        else fleet
    )


def _train_in_lockstep(
    shards: ShardTable, ledger: Ledger
) -> tuple[list[TrainingProgress], DataFrame]:
    """Train blocks until every fit has finished. Return each fit's progress and all tree nodes."""
    running = [TrainingProgress(fit.settings) for fit in shards.fits]
    blocks = []
    max_rounds = [_max_block_rounds(fit.settings, shards) for fit in shards.fits]
    while active_fits := [
        fit for fit, progress in enumerate(running) if not progress.finished
    ]:
        rounds = {fit: running[fit].next_rounds(max_rounds[fit]) for fit in active_fits}
        blocks.append(ledger.table(rounds, partial(grow_block, shards, rounds)))
        shards, metric_totals = shards.advance(blocks[-1], active_fits)
        for fit, metrics in compute_block_metrics(metric_totals, rounds).items():
            running[fit].record(metrics)
    return running, reduce(DataFrame.union, blocks)


def _max_block_rounds(settings: BoostingParams, shards: ShardTable) -> int:
    fleet = shards.fleet
    n_trees = settings.trees_per_round(fleet.n_classes)
    max_nodes = 2 * min(settings.leaves or math.inf, 2**settings.depth, fleet.n_vessels)
    n_scores = min(fleet.n_classes, 2 * (settings.node_classes or fleet.n_classes))
    bytes_per_round = 8 * max_nodes * (n_trees * len(NODE_FIELDS) + n_scores)
    if fleet.n_shards == 1 or fleet.team_sizes():
        return max(1, min(BLOCK_ROUNDS, BLOCK_BYTES // bytes_per_round))
    # The driver holds the blocks of all fits in memory at once and sends them to the tasks.
    return max(
        1,
        min(SHARDED_BLOCK_ROUNDS, BLOCK_BYTES // (bytes_per_round * len(shards.fits))),
    )


def _build_fitted_models(
    nodes: DataFrame,
    fits: Sequence[FitSpec],
    running: Sequence[TrainingProgress],
    fleet: DatasetLayout,
    fold_sizes: Mapping[int, int],
    thresholds: Mapping[Binning, np.ndarray],
) -> DataFrame:
    """Build one row per fit, truncated at its best round, with split bins mapped to real values."""
    fit_thresholds = [thresholds[Binning.of(fit)] for fit in fits]
    fit_metadata, n_trees = [], []
    for (model, fold, settings), progress in zip(fits, running):
        n_valid = fold_sizes.get(fold, 0)
        row_counts = {"n_train": fleet.n_vessels - n_valid, "n_valid": n_valid}
        model_info = {"model": model, "fold": fold, "best_round": progress.best_round}
        fit_metadata.append(model_info | row_counts | progress.curves())
        n_trees.append(progress.best_round * settings.trees_per_round(fleet.n_classes))

    def build_model_row(node_rows: pa.Table) -> pa.Table:
        fit = node_rows["fit"][0].as_py()
        forest = from_node_rows(node_rows)
        split_bins = np.minimum(forest["threshold"], BIN_SLOTS - 1).astype(int)
        forest["threshold"] = fit_thresholds[fit][forest["feature"], split_bins]
        return pa.table(
            build_fitted_row(fit_metadata[fit], forest, len(fit_thresholds[fit]))
        )

    retained_nodes = nodes.where(f"tree < array({', '.join(map(str, n_trees))})[fit]")
    return retained_nodes.groupBy("fit").applyInArrow(
        build_model_row, from_arrow_schema(FITTED_SCHEMA)
    )
