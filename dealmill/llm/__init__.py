"""Corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

The operators take and return DataFrames. ``queries`` applies each operator to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
