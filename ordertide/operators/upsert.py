"""Latest-wins upsert of staged rows into a keyed target table.

Parquet has no MERGE, so the merge is a pure transform that produces the
whole new table; the caller writes it to a new folder and switches readers to
it.  Target rows with a null key can never match, so they bypass the joins
instead of being hashed into one shuffle partition; updates are a left join
from the target (skewed target keys can be split by adaptive execution) and
inserts an anti join against the de-duplicated target keys.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_COLUMNS = (
    "order_id", "customer_email", "amount", "event_ts", "event_date", "source_file", "created_at", "updated_at",
)
PAYLOAD_COLUMNS = ("customer_email", "amount", "event_ts", "event_date", "source_file")
#: What a row says about its order; a new file or time alone is no change.
CONTENT = ("customer_email", "amount", "event_ts", "event_date")


def _source_payload(source: DataFrame, key: str) -> DataFrame:
    """Source rows renamed for the join, amounts narrowed to cents (half-up)."""
    return source.select(
        F.col(key).alias("_s_key"),
        F.lit(True).alias("_s_present"),
        *[
            (F.col(c).cast("decimal(18,2)") if c == "amount" else F.col(c)).alias(f"_s_{c}")
            for c in PAYLOAD_COLUMNS
        ],
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    now: dt.datetime,
    key: str = "order_id",
    *,
    update: bool = True,
    insert: bool = True,
) -> DataFrame:
    """Merge one-row-per-key ``source`` into ``target``.

    * matched target rows (all of them when the key repeats) take the source
      payload, nulls included, and ``updated_at = now``; ``created_at`` stays;
    * source keys held by no target row are inserted once with
      ``created_at = updated_at = now``;
    * every other target row, null keys included, is unchanged.

    ``update``/``insert`` switch either branch off.  The result only depends
    on the inputs and ``now``, so rerunning with the same clock is idempotent.
    """
    now_col = F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    cols = list(TARGET_COLUMNS)
    null_keys = target.where(F.col(key).isNull()).select(*cols)
    keyed = target.where(F.col(key).isNotNull()).select(*cols)
    src = _source_payload(source, key)

    parts = [null_keys]
    if update:
        # Left join from the target side: adaptive execution can split a key
        # that holds a large share of the target, which a full outer join
        # could not do.  The source holds one row per key.
        joined = keyed.join(src, keyed[key] == src["_s_key"], "left")
        matched = F.col("_s_present").isNotNull()
        parts.append(
            joined.select(
                key,
                *[F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in PAYLOAD_COLUMNS],
                "created_at",
                F.when(matched, now_col).otherwise(F.col("updated_at")).alias("updated_at"),
            )
        )
    else:
        parts.append(keyed)
    if insert:
        # Target keys are de-duplicated (combined map-side) before the anti join.
        held = keyed.select(F.col(key).alias("_t_key")).distinct()
        new = src.join(held, src["_s_key"] == held["_t_key"], "left_anti")
        parts.append(
            new.select(
                F.col("_s_key").alias(key),
                *[F.col(f"_s_{c}").alias(c) for c in PAYLOAD_COLUMNS],
                now_col.alias("created_at"),
                now_col.alias("updated_at"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*cols)


def merge_update(target: DataFrame, source: DataFrame, now: dt.datetime, key: str = "order_id") -> DataFrame:
    """Only the update branch: matched rows refreshed, nothing inserted."""
    return merge_upsert(target, source, now, key, insert=False)


def merge_insert(target: DataFrame, source: DataFrame, now: dt.datetime, key: str = "order_id") -> DataFrame:
    """Only the insert branch: target unchanged plus one row per new source key."""
    return merge_upsert(target, source, now, key, update=False)
