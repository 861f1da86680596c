"""shoplens: Spark jobs for a shop's ratings, recommendations, click log and birth-weight regression.

The package is organised by role:

* ``sources`` / ``sinks`` read and write tables (Parquet, CSV, JSON, JDBC, the Spark catalog).
* ``functions`` holds column expressions (hash buckets, id validation, path normalisation...).
* ``operators`` holds DataFrame -> DataFrame building blocks (filters, joins, constraint checks,
  distributed numbering, sessionisation).
* ``models`` wraps ``pyspark.ml`` ALS and linear regression.
* ``plans`` holds the end-to-end jobs, each a function of ``(spark, folder)`` that reads the
  named tables from ``folder`` and returns a DataFrame.
* ``streaming`` holds the Structured Streaming versions of the cleaning and counting jobs.
"""

__version__ = "0.1.0"
