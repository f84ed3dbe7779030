"""Landed sales JSON: lines -> records.

Landed files hold one JSON value per line; a line may instead hold a JSON
array whose elements are the records.  The functions here work on a frame of
lines with ``source_file``, ``line_no``, ``arrived_at`` and ``line`` columns
(the shape of a landing folder read with ``spark.read.text`` plus file
metadata, or of a table of landed lines), so batch and streaming jobs share
them.  Every line is parsed once, on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.functions.columns import json_kind, parse_json_value, strip_ws
from ordertide.operators.filters import keep_rows
from ordertide.session import spread_small_input

# Top-level fields of a landed sales record, in the order bronze keeps them.
SALES_FIELDS = ("order_id", "customer_email", "amount", "timestamp", "region", "product_sku", "channel", "note")

#: Map column with the text of all fields that have no column of their own, so that no landed field is lost.
OTHER_FIELDS = "other_fields"

#: Neighbouring lines of a file that stay together when a stream's lines are spread.
LINES_TOGETHER = 10_000

# JSON up to its next number, strings skipped whole, and the number.
_UP_TO_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
# Two private-use characters that mark a number turned into a string.
_NUMBER_MARK = "\ue000\uf8ff"


def mark_numbers(json_text: Column) -> Column:
    """JSON text with its numbers as marked strings: Spark's JSON reader would turn ``-50.70`` into ``-50.7``."""
    return F.regexp_replace(json_text, _UP_TO_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def unmark_numbers(value: Column) -> Column:
    """Text of a field of marked JSON as it landed, numbers inside nested values included."""
    plain = F.regexp_replace(value, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(F.contains(value, F.lit(_NUMBER_MARK)), plain).otherwise(value)


def spread_lines(lines: DataFrame) -> DataFrame:
    """Landed lines spread over all cores before they are parsed.

    A batch of a stream often lies in few splits, as lines that arrived together are stored together, and their
    number isn't known in advance.  So a stream's lines are always dealt out, in runs of neighbours: tables written
    from them then hold long runs of one file's path, which compress well.
    """
    if not lines.isStreaming:
        return spread_small_input(lines)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores, "source_file", F.floor(F.col("line_no") / LINES_TOGETHER))


def text_schema(fields: Sequence[str]) -> StructType:
    """Every field as nullable text, so inferred types can never conflict."""
    return StructType([StructField(f, StringType(), True) for f in fields])


def json_elements(v: Column) -> Column:
    """Records of a parsed value: the elements of an array, else the value itself;
    no records when the value is null (unparseable text).

    Lines are exploded rather than filtered so the optimizer cannot push a
    filter below the parse and parse every line twice.
    """
    elements = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(v.isNull(), F.array().cast("array<variant>"))
        .when(elements.isNotNull(), elements)
        .otherwise(F.array(v))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed value ``_v`` (null when the text is not exactly one JSON value).

    Jobs that need both the records and the rejected lines of the same input
    parse once with this and derive both from the result.
    """
    return spread_lines(lines).select("*", parse_json_value(F.col("line")).alias("_v"))


def records_of(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Records of already parsed lines (see :func:`raw_records`)."""
    return parsed.select(*keep, F.posexplode(json_elements(F.col("_v"))).alias("position", "record")).select(
        *keep, F.col("position").cast("int").alias("position"), "record"
    )


def raw_records(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no", "arrived_at")) -> DataFrame:
    """One row per record as a VARIANT, with its array ``position`` (0 for non-array lines).

    A line holding an array gives one record per element, whatever its type;
    any other valid JSON value is one record; empty and malformed lines give
    nothing (see :func:`malformed_lines`).
    """
    parsed = spread_lines(lines).select(*keep, parse_json_value(F.col("line")).alias("_v"))
    return records_of(parsed, keep)


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected lines of already parsed lines (see :func:`malformed_lines`)."""
    empty = strip_ws(F.col("line")) == ""
    reason = F.when(empty, F.lit("empty")).when(F.col("_v").isNull(), F.lit("malformed"))
    return keep_rows(parsed.select("*", reason.alias("reason")), F.col("reason").isNotNull()).drop("_v")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are empty (``reason='empty'``) or not exactly one JSON value (``'malformed'``)."""
    return rejects_of(parse_lines(lines))


def object_record_texts(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no", "arrived_at")) -> DataFrame:
    """JSON text of every object record, numbers marked, with its ``position`` (0 for object lines).

    Object lines are one record; each object element of an array line is one
    record.  Empty, malformed and non-object values give no row.  One scan and
    one generator: each line becomes a list of (element text, is-object flag).
    """
    v = parse_json_value(F.col("line"))
    parsed = spread_lines(lines).select(*keep, "line", v.alias("_v"), json_kind(F.col("line")).alias("_kind"))
    valid, kind = F.col("_v").isNotNull(), F.col("_kind")
    is_object, is_array = valid & (kind == "object"), valid & (kind == "array")
    marked = mark_numbers(F.col("line"))
    texts = F.when(is_object, F.array(marked)).when(is_array, F.from_json(marked, "array<string>"))
    flags = F.when(is_object, F.array(F.lit(True))).when(
        is_array,
        F.transform(
            F.try_variant_get(F.col("_v"), "$", "array<variant>"),
            lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)),
        ),
    )
    pairs = F.arrays_zip(texts.alias("t"), flags.alias("o"))
    elements = parsed.select(*keep, F.posexplode(pairs).alias("position", "_e"))
    return elements.where(F.col("_e.o")).select(
        *keep, F.col("position").cast("int").alias("position"), F.col("_e.t").alias("text")
    )


def record_text_fields(
    lines: DataFrame,
    fields: Sequence[str] = SALES_FIELDS,
    keep: Sequence[str] = ("source_file", "line_no", "arrived_at"),
) -> DataFrame:
    """One row per JSON-object record with the listed top-level fields as text.

    Strings are kept exactly; numbers and booleans become their JSON text and
    nested values JSON text; absent fields and JSON null are null.  Object
    lines are one record; each object element of an array line is one record
    (``position`` is its index).  Empty, malformed and non-object values give
    no row.  Field names match case-sensitively.  All other fields are in the
    map ``other_fields``, which is null if there are none.
    """
    records = object_record_texts(lines, keep).select(
        *keep, "position", F.from_json("text", "map<string,string>").alias("_r")
    )
    others = F.map_filter("_r", lambda name, _: ~name.isin(*fields))
    # compiled, unlike the filter, which then runs for records with such fields only
    has_others = F.size(F.array_except(F.map_keys("_r"), F.array(*map(F.lit, fields)))) > 0
    return records.select(
        *keep, "position", *[unmark_numbers(F.col("_r")[f]).alias(f) for f in fields],
        F.when(has_others, F.transform_values(others, lambda _, v: unmark_numbers(v))).alias(OTHER_FIELDS),
    )


def landed_field(table: DataFrame, name: str) -> Column:
    """A landed field of a bronze table, whether a record came before or after the field got its column."""
    other = F.col(OTHER_FIELDS)[name]
    return F.coalesce(F.col(f"`{name}`"), other) if name in table.columns else other


def record_field_names(lines: DataFrame, keep: Sequence[str] = ("source_file", "arrived_at")) -> DataFrame:
    """One row per (object record, top-level field name)."""
    return object_record_texts(lines, keep).select(*keep, F.explode(F.json_object_keys("text")).alias("field_name"))
