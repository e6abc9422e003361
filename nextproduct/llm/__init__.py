"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents (or pages):
filtering by URL, quality and toxicity, exact and near duplicates, benchmark
overlap, licence notices, mixing, sharding and token output. ``jobs`` runs
them over a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# The per-batch Python functions of these modules travel with their tasks, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
