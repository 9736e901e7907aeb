"""Statistical models fitted across many time series.

Spark reshapes, partitions and aggregates the data. NumPy runs the numerical work on chunks of bounded size:
one symbol's history, one tile of symbols, or one group's moments.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
