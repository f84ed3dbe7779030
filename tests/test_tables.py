"""Table helpers: typed creation with defaults, partitioned tables, views."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from ordertide.sources.tables import create_partitioned_table, create_table, publish_view, register_partitioned_folder


def test_create_table_with_default(spark, scratch_dir):
    schema = StructType.fromDDL("record string, source_file string, loaded_at timestamp_ntz")
    create_table(spark, "raw_defaults", schema, f"{scratch_dir}/raw", {"loaded_at": "localtimestamp()"})
    spark.sql("INSERT INTO raw_defaults (record, source_file) VALUES ('{}', 'f')")
    row = spark.table("raw_defaults").first()
    assert row.source_file == "f" and isinstance(row.loaded_at, dt.datetime)
    with pytest.raises(AnalysisException):
        create_table(spark, "raw_defaults", schema, f"{scratch_dir}/raw2")
    assert spark.table("raw_defaults").count() == 1


def test_registering_a_folder_leaves_existing_tables_alone(spark, scratch_dir):
    spark.range(3).write.saveAsTable("kept_orders")
    spark.range(5).selectExpr("id", "date'2025-01-01' as event_date").write.partitionBy("event_date").parquet(f"{scratch_dir}/p")
    with pytest.raises(AnalysisException):
        register_partitioned_folder(spark, "kept_orders", f"{scratch_dir}/p")
    assert spark.table("kept_orders").count() == 3


def test_partitioned_table_created_once(spark, scratch_dir):
    schema = StructType.fromDDL("order_id string, amount double, event_date date")
    create_partitioned_table(spark, "curated_once", schema, f"{scratch_dir}/c")
    spark.createDataFrame([("a", 1.0, dt.date(2025, 1, 1)), ("b", 2.0, None)], schema).write.insertInto("curated_once")
    create_partitioned_table(spark, "curated_once", schema, f"{scratch_dir}/c")
    assert spark.table("curated_once").count() == 2
    assert spark.table("curated_once").where("event_date is null").count() == 1


def test_publish_view(spark):
    publish_view(spark.range(3), "three_rows")
    assert spark.sql("select count(*) from three_rows").first()[0] == 3


def test_versions_replace_without_deleting(spark, scratch_dir):
    import os

    from ordertide.sources.tables import current_version, publish_version, read_current

    root = f"{scratch_dir}/gold"
    assert read_current(spark, root) is None
    first = publish_version(spark.range(3), root)
    second = publish_version(spark.range(5).withColumnRenamed("id", "n"), root)
    assert current_version(spark, root) == second
    current = read_current(spark, root)
    assert current.count() == 5 and current.columns == ["n"]
    assert os.path.isdir(first.removeprefix("file:")) and spark.read.parquet(first).count() == 3


def test_new_tables_never_replace(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    from ordertide.sources.tables import write_table

    write_table(spark.range(2), f"{scratch_dir}/t")
    with pytest.raises(AnalysisException):
        write_table(spark.range(2), f"{scratch_dir}/t")
