"""Exports delivered as whole JSON files: file text -> records.

An export is one JSON value over any number of lines, normally an array of records.  It counts as a whole: one
that is cut off, has text after its end or repeats a field name in an object gives no records at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.columns import parse_json_value, strip_ws
from ordertide.session import spread_small_input
from ordertide.sources.landing import json_elements

#: Spark holds up to 128 MB in one parsed value; longer arrays are parsed in runs of whole elements.
RUN_CHARS = 32 << 20

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{},]', re.DOTALL)
_BLANK = " \t\r\n"


def element_runs(text: str, run_chars: int = RUN_CHARS) -> list[str]:
    """Cut an array's text into arrays of about ``run_chars`` characters with all its elements in order.

    The whole text is a valid array exactly if all of the runs are.  Text that isn't framed as an array comes back
    uncut.
    """
    runs, start, depth = [], 0, 0
    for token in _TOKEN.finditer(text):
        kind, at = token[0], token.start()
        if kind in ("[", "{"):
            depth += 1
            if depth == 1:
                if kind == "{" or text[:at].strip(_BLANK):
                    return [text]
                start = at + 1
        elif kind in ("]", "}"):
            depth -= 1
            if depth <= 0:
                runs.append(text[start:at])
                whole = kind == "]" and not text[at + 1 :].strip(_BLANK) and (len(runs) == 1 or all(r.strip(_BLANK) for r in runs))
                return [f"[{run}]" for run in runs] if whole else [text]
        elif kind == "," and depth == 1 and at - start >= run_chars:
            runs.append(text[start:at])
            start = at + 1
    return [text]


def _runs(content: Column, run_chars: int) -> Column:
    cut = F.udf(lambda text: None if text is None else element_runs(text, run_chars), "array<string>", useArrow=True)
    long = F.when(F.char_length(content) > run_chars, content)  # only these reach Python
    return F.coalesce(cut(long), F.array(content))


def export_records(files: DataFrame, keep: tuple[str, ...] = ("source_file",), run_chars: int = RUN_CHARS) -> DataFrame:
    """``keep`` columns with ``position``, ``record`` (a VARIANT) and ``reason`` for each record of ``files``' ``content``.

    An array gives a record for each element, whatever its type; inner arrays stay whole; any other value is one
    record; an empty array gives none.  A file that isn't exactly one JSON value gives one row without a record,
    whose ``reason`` is ``empty`` or ``malformed``.  Every file is parsed once.
    """
    content = F.coalesce("content", F.lit(""))
    parsed = spread_small_input(files).select(
        *keep, (strip_ws(content) == "").alias("_blank"), F.transform(_runs(content, run_chars), parse_json_value).alias("_values")
    )
    items = F.transform(
        F.flatten(F.transform("_values", json_elements)),
        lambda record, i: F.struct(i.alias("position"), record.alias("record"), F.lit(None).cast("string").alias("reason")),
    )
    broken = F.struct(
        F.lit(0).alias("position"), F.lit(None).cast("variant").alias("record"),
        F.when(F.col("_blank"), "empty").otherwise("malformed").alias("reason"),
    )
    whole = ~F.exists("_values", lambda v: v.isNull())
    return parsed.select(*keep, F.inline(F.when(whole, items).otherwise(F.array(broken))))
