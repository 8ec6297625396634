"""Formbook: pre-game features, win probability models and weekly picks for head-to-head games, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks are serialized with them and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
