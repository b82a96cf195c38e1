"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; ``data_dir`` is the root of a
store. Jobs that write also take ``target``, the output store. Pass ``data_dir`` as the target to update
in place, or omit it for a dry run on a temporary branch of the data.
"""
