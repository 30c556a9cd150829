"""Distributed multiclass gradient-boosted trees for vessel classification.

MLlib's boosted trees are binary-only, lack regularization, leaf limits and early stopping patience,
and run separate Spark jobs for each fold and class. Here, all folds and classes share each pass
over the data.

    binning   candidate split thresholds, shared by all shards of a fit
    shards    the table of binned vessels and their scores
    teams     tasks that hold a fit's data across rounds and exchange gradient statistics
    growing   splits and leaves, from statistics aggregated over all shards
    training  blocks of rounds, learning curves and early stopping
    scoring   probabilities from fitted trees
    fitted    the table of fitted models and their tree nodes
"""
