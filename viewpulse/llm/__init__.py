"""Preparing text corpora for language-model training.

Filters, deduplication, mixing, sharding and packing of document tables. Every
operator takes and returns DataFrames; ``queries`` applies them to a data folder.
"""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with the job, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
