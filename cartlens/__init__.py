"""cartlens: grocery-order analytics on Spark DataFrames.

Every analysis is a function from DataFrames to a DataFrame, built from Spark's
built-in operators so that Catalyst can push filters into the Parquet scans,
prune columns, pick join strategies and pre-aggregate before shuffles.  Each
query also has a ``*_job(spark, root)`` function that reads the tables it needs
from one folder of ``<table>.parquet`` files and returns the lazy result.
"""
