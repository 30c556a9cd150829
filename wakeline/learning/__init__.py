"""Gear classifiers, out-of-fold scoring and hyperparameter search."""
