"""Whole-file JSON exports (all contents made up)."""

import json
import re
import uuid
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.plans.exports import ExportStore, array_export_load, export_sales_lines, sales_lines
from ordertide.sources.exports import element_runs, export_records

NOTE = 'brackets ] } , [ { and "quotes"\n and \\ marks'
RECORDS = [{"order_id": f"SO-{i}", "Order_ID": i, "items": [{"n": 1}, [2, 3]], "note": NOTE} for i in range(20)]
FILES = {
    "indented": json.dumps(RECORDS, indent=4),
    "windows": json.dumps(RECORDS, indent="\t").replace("\n", "\r\n"),
    "one_line": json.dumps(RECORDS, separators=(",", ":")),
    "other_types": '[1.50, "text", null, [1, [2]], true, {"a": -50.70}]',
    "one_object": '\n{"a": 1}\n',
    "none": " [ ] ",
    "blank": " \n\t",
    "cut_off": json.dumps(RECORDS, indent=2)[:-20],
    "cut_between": json.dumps(RECORDS)[:-1],
    "more_text": json.dumps(RECORDS) + "\n]",
    "second_value": "[1]\n[2]",
    "same_field_twice": '[{"a": 1}, {"b": 1, "b": 2}]',
    "last_comma": '[{"a": 1},\n]',
}
BROKEN = {"blank": "empty", **dict.fromkeys(["cut_off", "cut_between", "more_text", "second_value", "same_field_twice", "last_comma"], "malformed")}


def exports(spark, files):
    rows = [(i, name, text) for i, (name, text) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_id long, source_file string, content string").withColumn("arrived_at", F.current_timestamp())


@pytest.mark.parametrize("run_chars", [1 << 25, 1, 700])
def test_every_element_of_whole_files_is_a_record(spark, run_chars):
    rows = export_records(exports(spark, FILES), run_chars=run_chars).select("source_file", "position", F.to_json("record").alias("json"), "reason")
    found, reasons = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r.source_file, r.position)):
        if r.reason:
            reasons[r.source_file] = r.reason
        else:
            found.setdefault(r.source_file, []).append(json.loads(r.json))
    assert reasons == BROKEN
    assert found == {
        "indented": RECORDS, "windows": RECORDS, "one_line": RECORDS, "one_object": [{"a": 1}],
        "other_types": [1.5, "text", None, [1, [2]], True, {"a": -50.7}],
    }


def test_runs_hold_all_elements():
    for size in (1, 30, 10_000):
        runs = element_runs(FILES["indented"], size)
        assert [x for run in runs for x in json.loads(run)] == RECORDS
    assert len(element_runs(FILES["indented"], 1)) == len(RECORDS)
    assert all(element_runs(FILES[name], 1) == [FILES[name]] for name in ("cut_off", "more_text", "second_value", "last_comma", "one_object"))


def test_loads_stamp_their_own_time_and_bring_each_file_once(spark, scratch_dir):
    store = ExportStore(spark, scratch_dir, f"exports_{uuid.uuid4().hex[:8]}")
    store.load(exports(spark, {k: FILES[k] for k in ("indented", "blank", "cut_off")}))
    store.load(exports(spark, FILES))
    times = {r.source_file: (r.n, r.times, r.at) for r in spark.table(store.table).groupBy("source_file").agg(
        F.count("loaded_at").alias("n"), F.count_distinct("loaded_at").alias("times"), F.max("loaded_at").alias("at")).collect()}
    assert {k: v[:2] for k, v in times.items()} == {"indented": (20, 1), "windows": (20, 1), "one_line": (20, 1), "one_object": (1, 1), "other_types": (6, 1)}
    assert times["indented"][2] < times["windows"][2] == times["other_types"][2]
    assert {r.source_file: r.reason for r in store.broken().collect()} == BROKEN and store.broken().count() == len(BROKEN)


def test_exports_of_the_tables(spark, tables_dir):
    files = {r.source_file: r.content for r in spark.read.parquet(f"{tables_dir}/export_files.parquet").collect()}
    expected = {}
    for name, text in files.items():
        try:
            value = json.loads(text, object_pairs_hook=lambda pairs: dict(pairs) if len(dict(pairs)) == len(pairs) else 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if value != []:
            expected[name] = len(value) if isinstance(value, list) else 1
    loaded = array_export_load(spark, tables_dir)
    assert loaded.columns == ["record", "source_file", "loaded_at"]
    assert {r.source_file: r["count"] for r in loaded.groupBy("source_file").count().collect()} == expected


def test_lines_share_the_amount(spark):
    item = lambda sku, n: {"product_sku": sku, "quantity": n}
    orders = [
        {"order_id": "thirds", "amount": 10, "timestamp": "2025-01-02", "items": [item("A", 1), item("A", 1), item("A", 1)]},
        {"order_id": "prices", "amount": "7.005", "items": [item("A", 2), item("none", 5), item("B", 1), item("B", 2.0)]},
        {"order_id": "free", "amount": 3, "items": [item("none", 1), item(7, "2"), item("A", -1), item("A", 1.5)]},
        {"order_id": "bare", "amount": 4}, {"order_id": "empty", "amount": 5, "items": []}, {"order_id": "text", "amount": 5, "items": "A"},
        {"order_id": "again", "amount": 1, "items": [item("A", 1)] * 2}, {"order_id": "again", "amount": 2, "items": [item("B", 1)]},
        {"order_id": "bad", "amount": -1}, {"order_id": None, "amount": 1}, 5, {"order_id": "bare", "amount": "x"},
    ]
    catalog = spark.createDataFrame([("A", "a", Decimal("1.00")), ("B", "b", Decimal("2.50"))], "product_sku string, category string, list_price decimal(18,2)")
    records = export_records(exports(spark, {"f": json.dumps(orders)}), ("file_id", "source_file", "arrived_at"))
    found = defaultdict(list)
    for r in sorted(sales_lines(records, catalog).collect(), key=lambda r: (r.order_id, r.line_no)):
        found[r.order_id].append((r.line_no, r.product_sku, r.product_category, r.quantity, float(r.amount)))
    assert found == {
        "thirds": [(1, "A", "a", 1, 3.33), (2, "A", "a", 1, 3.34), (3, "A", "a", 1, 3.33)],
        "prices": [(1, "A", "a", 2, 1.48), (2, "none", None, 5, 0.0), (3, "B", "b", 1, 1.84), (4, "B", "b", 2, 3.69)],
        "free": [(1, "none", None, 1, 0.0), (2, None, None, None, 0.0), (3, "A", "a", None, 0.0), (4, "A", "a", None, 3.0)],
        "bare": [(1, None, None, None, 4.0)], "empty": [(1, None, None, None, 5.0)], "text": [(1, None, None, None, 5.0)],
        "again": [(1, "B", "b", 1, 2.0)],
    }


def test_exported_lines_add_up(spark, tables_dir):
    amounts = {}
    for f in sorted(spark.read.parquet(f"{tables_dir}/export_files.parquet").collect(), key=lambda f: (f.arrived_at, f.file_id)):
        try:
            value = json.loads(f.content, parse_float=Decimal, object_pairs_hook=lambda pairs: dict(pairs) if len(dict(pairs)) == len(pairs) else 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        for r in value if isinstance(value, list) else [value]:
            amount = r.get("amount") if isinstance(r, dict) and r.get("order_id") is not None else None
            if isinstance(amount, str):  # numeric text counts as well
                amount = Decimal(amount.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+([.][0-9]*)?\s*", amount) else None
            if isinstance(amount, (int, Decimal)) and amount >= 0:
                amounts[str(r["order_id"])] = Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
    found = defaultdict(Decimal)
    for r in export_sales_lines(spark, tables_dir).collect():
        found[r.order_id] += r.amount
    assert found == amounts and amounts
