"""Entry points for all jobs and reports, each called as ``query(spark, data_dir)``.

``inputs`` lists the tables in ``data_dir``. Queries that run a job use a fresh scratch lakehouse
and return the job's output table; inputs are never modified. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
