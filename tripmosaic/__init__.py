"""Segmentation of ride-hailing trips on Spark, from raw records to labelled segments."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers that run inside tasks are serialised with the task.
# Executors then need NumPy and Arrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
