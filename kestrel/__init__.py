"""kestrel: DataFrame jobs for app-install analytics on Spark.

The package is organised by role:

- ``functions``  column expressions (token splitting, null cleaning, cell bytes, time labels)
- ``sources``    readers that turn raw tables and folders into typed DataFrames
- ``operators``  reusable DataFrame -> DataFrame transforms (counts, rankings, joins, cells, sinks)
- ``streaming``  Structured Streaming jobs built on the same operators
- ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and writer objects of this package that run inside Python tasks are shipped by
# value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
