"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` and optional parameters.  Where a
job's result can be stated in plain SQL, the module holding the job also
holds that SQL (DuckDB dialect, tables as views under their own names) as a
top-level constant named ``<JOB>_SQL``; the tests compare the two.
"""
