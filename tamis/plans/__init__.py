"""Reports and jobs over the raw tables, with one package per domain.

Each is a function that takes a SparkSession and ``source``, the raw table directory, and returns a
DataFrame. A job also takes ``output``, writes its tables there and returns the main one as stored.
Where a result can be expressed in plain SQL, the package's ``sql`` directory holds a reference
query for the tests.
"""
