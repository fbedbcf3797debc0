"""Table-level operators: rollups, category lists, outlier bounds, data quality."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
