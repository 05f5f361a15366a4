"""Corpus preparation for language model training: filtering, deduplication, scoring, packing and storage."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and the other dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
