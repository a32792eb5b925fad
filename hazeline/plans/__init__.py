"""Batch jobs and reports.

Each module contains DataFrame transformations and path-based jobs, followed by its dataset queries:
functions of ``(spark, data_dir)`` that run the same code on a folder of input tables. Any files
they write go to a new scratch folder.
"""
