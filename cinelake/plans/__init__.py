"""Batch jobs and reports for the catalog, implemented as functions of DataFrames and stores."""
