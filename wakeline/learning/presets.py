"""Hyperparameter presets and decision threshold grids for the classification jobs."""

import math
from dataclasses import replace

import numpy as np

from wakeline.learning.boosting.settings import BoostingParams

# Loss weights for seine, gillnet and trawl; gillnet is the rarest class.
CLASS_WEIGHTS = (3.0, 5.0, 2.5)

# Trees limited by leaf count, with a minimum row count and a tiny minimum Hessian sum per leaf.
LEAFWISE = BoostingParams(
    rounds=100, depth=10, leaves=31, min_leaf_rows=20, min_leaf_weight=1e-3, l2=0.0
)

# Depth-limited trees with strong L2 regularisation.
SHALLOW = BoostingParams(rounds=300, depth=6, l2=3.0)

# Deep trees with minimal regularisation.
DEEP = BoostingParams(rounds=250, rate=0.2, depth=10, l1=0.004, l2=0.002)

STOPPED_ON_F1 = replace(LEAFWISE, rounds=5000, metric="macro_f1", patience=100)
EARLY_STOP_ON_LOSS = replace(STOPPED_ON_F1, metric="log_loss")
SUBSAMPLED = replace(
    EARLY_STOP_ON_LOSS, depth=6, leaves=50, row_sample=0.8, feature_sample=0.8
)
SUBSAMPLED_WIDE = replace(
    SUBSAMPLED, depth=7, leaves=70, metric="error_rate", patience=500
)
HOLDOUT = replace(SHALLOW, rounds=1000, metric="log_loss")
HOLDOUT_EARLY_STOP = replace(HOLDOUT, patience=100)
HOLDOUT_PENALISED = replace(HOLDOUT_EARLY_STOP, l2=20.0)
DEEP_EARLY_STOP = replace(DEEP, metric="log_loss", patience=20)
WEIGHTED_LEAFWISE = replace(
    LEAFWISE, rounds=200, rate=0.3, leaves=20, class_weights=CLASS_WEIGHTS
)
WEIGHTED_SHALLOW = replace(
    SHALLOW, rounds=800, rate=0.4, depth=5, class_weights=CLASS_WEIGHTS
)

# One tree per class with unclipped Newton steps at the leaves, so each node can be checked by hand.
DEEP_PER_CLASS = replace(DEEP, per_class=True, max_step=math.inf)

STACKED_LEARNERS = (LEAFWISE, BoostingParams(rounds=100, rate=0.3, depth=6), SHALLOW)
BLENDED_LEARNERS = (DEEP, WEIGHTED_LEAFWISE, WEIGHTED_SHALLOW)

# Candidate near-tie margins for probabilities, squashed raw scores, and the squashed raw scores of
# a heavily regularised model.
PROBABILITY_MARGINS = tuple(step / 100_000 for step in range(1, 11))
SQUASHED_MARGINS = tuple(np.linspace(0.0003, 0.0005, 10).tolist())
PENALISED_MARGINS = tuple(np.linspace(0.0001, 0.0003, 10).tolist())

# Candidate confidence thresholds above which a cascade uses only its first model.
CASCADE_CONFIDENCES = tuple(percent / 100 for percent in range(50, 81))
