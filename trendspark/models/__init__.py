"""Training and scoring. Spark partitions the work; small NumPy kernels run inside its tasks."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, pandas and Arrow but do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
