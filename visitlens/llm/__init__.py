"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator on DataFrames: quality rules, line and passage
deduplication, near-duplicate documents, URL filters, tokenisation, token
counts, packing, language-model scores and document fingerprints. ``queries``
applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
