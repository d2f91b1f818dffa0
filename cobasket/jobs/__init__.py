"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs one
piece of the mining work on Spark and returns the result without collecting
it.  Jobs that write files put them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""
