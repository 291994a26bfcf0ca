"""Ready-to-run jobs over a folder of shop tables.

Each job takes ``(spark, base_dir)`` plus optional parameters, reads the tables
it needs from ``base_dir`` with their declared schemas and returns a
DataFrame.  Where a job's result can be stated in plain SQL, the SQL sits next
to it as a constant named ``<JOB>_SQL``; it runs on DuckDB over the same tables
and serves as that job's test.
"""
