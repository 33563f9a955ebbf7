"""Named queries over the stored tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns its result lazily, unless a step must run first (a streaming job
run to completion, a mining level).  Where a query's result can be stated
in SQL, the SQL sits beside it as a constant named ``<QUERY>_SQL``, written
for DuckDB over views named after the tables; the tests compare the two.
"""
