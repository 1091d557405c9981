"""Text corpus preprocessing for language model training. The rest of the library does not import this package."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies installed but not
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
