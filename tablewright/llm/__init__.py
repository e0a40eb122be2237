"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

The operators take a DataFrame with the columns ``doc_id`` and ``text``. Spark handles partitioning,
joins and aggregation; each task processes Arrow batches with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
