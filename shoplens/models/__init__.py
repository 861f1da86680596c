"""Thin, parameterised wrappers over ``pyspark.ml`` ALS and linear regression."""
