"""Analyses over the grocery tables, each with a ``*_job(spark, root)`` runner."""
