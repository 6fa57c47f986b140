"""Tamis: data preparation and statistical analysis on Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles I/O, and ``plans`` and ``streaming`` contain the queries and jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle UDFs and their helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
