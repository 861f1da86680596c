"""End-to-end jobs. Each public ``*_job`` style function takes ``(spark, folder)`` plus optional
parameters, reads the named tables from ``folder`` and returns a DataFrame."""
