"""lakemill: PySpark operators and jobs for ingesting, cleaning, reshaping and reporting on tables
and event streams.

Sub-packages:

* ``functions`` - Column builders (banding, geodesy, text tokens, numeric text, item categories).
* ``operators`` - DataFrame -> DataFrame operators, composable with ``DataFrame.transform``.
* ``sources``   - readers, writers, catalog registration, incremental ingest and JDBC.
* ``streaming`` - Structured Streaming jobs over event topics or file drops.
* ``plans``     - end-to-end jobs and one runnable function per named query,
  each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
