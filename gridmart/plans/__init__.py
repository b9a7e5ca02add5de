"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by the jobs that run them on a data
directory. Jobs take ``(spark, data_dir)``. Jobs that write output also take an ``output_dir``,
which defaults to a new directory in the shared workspace.
"""
