"""Vessel track analytics and fishing-gear classification on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task. Executors need NumPy,
# pandas and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
