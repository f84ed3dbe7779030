"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Characters removed as outer white space.
_WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: str | Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks), unlike ``trim``."""
    return F.btrim(_c(col), F.lit(_WHITE_SPACE))


def json_kind(text: str | Column) -> Column:
    """Kind of JSON text from its first significant character: object, array, string or scalar.

    Only meaningful for text that parses as JSON; it avoids walking the parsed
    value to find its type.
    """
    first = F.substring(strip_ws(text), 1, 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .otherwise(F.lit("scalar"))
    )


def parse_json_value(text: str | Column) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT, else null.

    The text is parsed once, as the first element of an array whose second one
    is a hash of the text.  Both come back only if the text is one whole value:
    a second value or junk after the first shifts or hides the hash, even where
    the text closes the array itself.  Truncated text and repeated field names
    don't parse.  The value is taken by an index that is null without the hash:
    in a ``when``, Spark would parse the text again for the value.
    """
    t = _c(text)
    mark = F.xxhash64(t)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == mark
    return F.get(F.array(F.try_variant_get(wrapped, "$[0]", "variant")), F.when(whole, F.lit(0)))


def variant_field(v: str | Column, name: str) -> Column:
    """Field ``name`` of an object VARIANT (case-sensitive); SQL null when absent."""
    return F.try_variant_get(_c(v), f"$.{name}", "variant")


def variant_text(v: str | Column) -> Column:
    """A VARIANT as text: strings unquoted, other values as JSON text, null stays null."""
    v = _c(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


# A plain decimal number, with or without an exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_double(text: str | Column) -> Column:
    """Decimal or exponent text as a double after removing outer white space; otherwise null."""
    t = strip_ws(text)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def is_finite(x: str | Column) -> Column:
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def normalize_email(col: str | Column) -> Column:
    """Outer spaces removed and lower-cased; tabs stay, as ``trim`` keeps them."""
    return F.lower(F.trim(_c(col)))


# A time of day followed by a zone designator (Z, UTC or a numeric offset).
_ZONED = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|UTC|[+-][0-9]{1,2}(:?[0-9]{2})?)$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_DATED = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$"


def parse_instant(text: str | Column) -> Column:
    """Timestamp text as an instant, independent of the session time zone.

    ``Z`` and numeric offsets are honoured; zone-less and date-only text is
    taken as UTC (date-only at midnight); text without a full date (``n/a``,
    ``12:30:00``, epoch digits) is null.
    """
    t = F.trim(_c(text))
    utc_text = (
        F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(_ZONED), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(_DATED), F.try_to_timestamp(utc_text))


def parse_wallclock(text: str | Column) -> Column:
    """Text with a full date as wall-clock time (``timestamp_ntz``); a zone suffix is ignored."""
    return F.when(F.trim(_c(text)).rlike(_DATED), _c(text).try_cast("timestamp_ntz"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_wallclock(ts: str | Column) -> Column:
    """An instant as UTC wall-clock time (``timestamp_ntz``), whatever the session time zone."""
    seconds = (F.unix_micros(_c(ts)) / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds)


def cents(x: str | Column) -> Column:
    """Round half-even to cents and return a double."""
    return F.bround(_c(x), 2).cast("double")


def mean_of(total: str | Column, n: str | Column) -> Column:
    """``total / n`` as a double, null when ``n`` is 0 or null."""
    return F.try_divide(_c(total).cast("double"), _c(n).cast("double"))


def amount_sums(amount: str | Column) -> Column:
    """Sums of a double column: ``exact`` at 6 decimals, and ``rough`` as a double.

    ``exact`` is null if an amount or the sum reaches 1e32, which no exact type
    holds; ``amount_total`` then falls back to ``rough``, for that group only.
    """
    exact = _c(amount).try_cast("decimal(38,6)")
    whole = F.count(exact) == F.count(_c(amount))
    return F.struct(F.when(whole, F.try_sum(exact)).alias("exact"), F.sum(_c(amount)).alias("rough"))


def amount_total(sums: str | Column) -> Column:
    """The total of ``amount_sums`` in cents, as a double."""
    sums = _c(sums)
    return F.coalesce(cents(sums["exact"]), cents(sums["rough"]))


def amount_mean(sums: str | Column, n: str | Column) -> Column:
    """The mean of ``amount_sums`` over ``n`` amounts, from the rounded total, in cents as a double."""
    total = F.bround(_c(sums)["exact"], 2).try_cast("decimal(25,2)")
    return F.coalesce(cents(total / _c(n)), cents(amount_total(sums) / _c(n)))
