"""URL filters with dated lists: each capture is judged by the entries in force when it was fetched.

An entry is a host (``example.com``, which covers its subdomains) or a host with the start of a path
(``example.com/shop``); a top-level domain such as ``com`` covers nothing but itself.  Its dated changes become
validity intervals.  A capture looks up its own host,
parent domains and path starts, and the most specific entry in force at its fetch time decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tables import pack, unpack


def validity_intervals(changes: DataFrame) -> DataFrame:
    """One row an entry with its ``intervals``: ``since``, ``until`` (null: still in force) and ``verdict``.

    ``changes`` has entry, since and verdict: ``block``, ``allow``, or null once the entry is taken off its
    list.  Of changes at the same time a block counts before an allowance, and that before a removal.
    Rows without entry or time are ignored.
    """
    known = changes.where(F.col("entry").isNotNull() & F.col("since").isNotNull())
    latest = known.groupBy(F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "since").agg(F.max("verdict").alias("verdict"))
    steps = latest.groupBy("entry").agg(F.sort_array(F.collect_list(F.struct("since", "verdict"))).alias("steps"))
    intervals = F.transform(
        "steps",
        lambda step, i: F.struct(
            step["since"].alias("since"), F.get(F.col("steps"), i + 1)["since"].alias("until"), step["verdict"].alias("verdict")
        ),
    )
    return steps.select("entry", F.filter(intervals, lambda x: x["verdict"].isNotNull()).alias("intervals"))


def entries_of(url: Column) -> Column:
    """Entries that would cover a URL, the least specific first: parent domains, the host, path starts."""
    address = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", "")
    host = F.regexp_extract(address, r"^[^/?#:]*", 0)
    path = F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.array_remove(F.split(path, "/"), "")
    domains = F.transform(F.sequence(F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(1)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(F.length(host) > 0, F.concat(domains, starts))


def judge_captures(
    captures: DataFrame, changes: DataFrame, *, url_column: str = "url", time_column: str = "fetched_at"
) -> DataFrame:
    """Every capture with the deciding ``entry`` (null if none is in force) and ``blocked``.

    Each URL and time is judged once, however many captures share it.  Captures without URL, host or
    time are not blocked.  Input columns named like an added one are replaced.
    """
    rows = pack(captures, url=F.col(f"`{url_column}`"), at=F.col(f"`{time_column}`"))
    asked = rows.select("url", "at").where("url is not null and at is not null").distinct()
    candidates = asked.select("url", "at", F.posexplode(entries_of(F.col("url"))).alias("detail", "entry"))
    matched = candidates.join(validity_intervals(changes), "entry")
    now = F.filter("intervals", lambda x: (x["since"] <= F.col("at")) & (x["until"].isNull() | (F.col("at") < x["until"])))
    decided = (
        matched.withColumn("verdict", F.get(now, F.lit(0))["verdict"])
        .where("verdict is not null")
        .groupBy("url", "at")
        .agg(F.max(F.struct("detail", "entry", "verdict")).alias("found"))
    )
    judged = rows.join(decided, ["url", "at"], "left")
    blocked = F.coalesce(F.col("found.verdict") == "block", F.lit(False))
    return unpack(judged, entry=F.col("found.entry"), blocked=blocked)
