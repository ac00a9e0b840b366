"""kestrel: batch analytics jobs on Spark DataFrames.

Operators take and return DataFrames and keep their work on the executors:
top-N per group, moving averages and row numbers that stay balanced when one
key holds a large share of the rows, process durations from event logs,
neighbour clustering under Canberra distance, relational building blocks,
file and database round trips, and restartable streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run inside tasks (pandas UDFs and
# state functions) travel by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
