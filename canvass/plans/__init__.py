"""Jobs over a folder of input tables.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame`` that
reads the tables it needs (``{tables_dir}/{name}.parquet``), runs the
operators and returns the result lazily. Jobs that store output (levels,
tallies, archives, logs) write under the shared working folder named by
``spark.checkpoint.dir`` (see ``canvass.session.work_dir``).
"""
