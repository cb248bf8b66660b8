"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so their array code ships with tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
