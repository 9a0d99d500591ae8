"""Prepare text corpora for training: filtering, deduplication, scans, mixing, formatting and packing.

A *document* is a row with an integer `doc_id` and a `text`. A *word* is a sequence of characters other than
ASCII whitespace. Operators take and return DataFrames; `jobs` applies them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
