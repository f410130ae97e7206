"""Named jobs: each reads raw tables from a data folder and returns one DataFrame.

Signature: ``job(spark, data_dir, **parameters)``. Parameters have defaults so a job can
be run as-is; pass a day, keyword or cut time to change them.
"""
