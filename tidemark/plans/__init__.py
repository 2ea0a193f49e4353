"""Jobs: each composes operators over the raw input tables into one result.

Functions named after a job take ``(spark, source_dir, ...)``, read the raw
tables from ``source_dir`` and return the job's result as a DataFrame. Jobs
that publish tables write them under a run folder inside the cluster's shared
checkpoint folder unless a warehouse path is given.
"""
