"""Tallywatch: payment fraud analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` handles I/O, ``streaming`` updates tables from live feeds, and ``plans`` combines them
into jobs that run on a directory of input tables.
"""

__version__ = "0.1.0"
