"""Business-record analytics as Spark DataFrame jobs.

Workloads: LIFO stock positions, a client ledger, customer orders and their
outliers, firms and their staff, a lending library, and a budgeted activity
forest with participants. Every job is a plain function from DataFrames to
DataFrames; the functions that take ``(spark, data_dir)`` load the typed
tables from a folder of Parquet files and run one report end to end.
"""

import copyreg
import functools
import sys

from pyspark import cloudpickle

# Python functions go to the executors by value, so that these need not have the package installed.
# Cached ones go as the function that they wrap, and start with an empty cache there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
copyreg.pickle(type(functools.cache(len)), lambda cached: (functools.cache, (cached.__wrapped__,)))

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
