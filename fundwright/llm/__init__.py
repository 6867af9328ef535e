"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
