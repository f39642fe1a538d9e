"""Spark feature, training and scoring jobs that predict whether gold will outperform stocks."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers used inside tasks are serialized with those tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
