"""End-to-end jobs and one runnable function per named query.

Every query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame. Jobs that write files put them in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
