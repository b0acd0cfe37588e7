"""Batch jobs and reports, organized by subject area.

Functions that take DataFrames or a warehouse contain the logic. Entry points that take
`(spark, data_dir)` run it on a data directory, and write only to their own scratch directory.
"""
