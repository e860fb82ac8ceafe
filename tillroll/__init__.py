"""tillroll: turn retail sales snapshots into clean tables and profit reports on Spark.

The library is a set of lazy DataFrame operators (``operators``), column
expressions (``functions``), readers (``sources``), writers (``sinks``),
composed batch jobs (``plans``) and incremental jobs (``streaming``).
Every operator takes and returns a ``DataFrame`` and leaves planning to Spark.
"""

__version__ = "0.1.0"
