"""Operators that prepare a text corpus for language model training. The rest of the library does not import them."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
