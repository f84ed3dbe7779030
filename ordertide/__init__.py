"""ordertide: Spark-native sales-order ingestion, upsert, quality and reporting jobs.

The package is organised by role:

* ``functions`` - column expressions (JSON text handling, parsing, money rounding).
* ``sources``   - readers and writers: landed JSON lines, JDBC, Parquet tables.
* ``operators`` - DataFrame -> DataFrame building blocks (quality checks, dedup,
  upsert, metrics, reporting).
* ``plans``     - end-to-end jobs that compose operators, plus table-level entry
  points taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the bronze/silver flow.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
