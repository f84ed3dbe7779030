"""Packing token sequences by length patterns (non-negative least squares packing).

Documents are cut into pieces of at most ``length`` tokens; only lengths matter after that.  A pattern is
up to three lengths that fill a sequence exactly.  Non-negative least squares finds how often to repeat
each pattern to use up the histogram of lengths; the counts are rounded, and what is left is packed
best-fit, longest first.  The plan depends on the number of lengths, not of documents, so the driver
makes it from the histogram and the cluster assigns the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.llm.tables import bound_batches, written
from ordertide.llm.text_batches import slices
from ordertide.llm.token_ids import ENCODE_BYTES, encoder, tokenizer_path
from ordertide.session import load

#: Tokens in a packed sequence.
SEQUENCE_LENGTH = 1024
#: Steps of the least-squares fit.
FIT_STEPS = 300


def exact_patterns(length: int) -> np.ndarray:
    """All patterns of two or three positive lengths that add up to ``length``; the first may be 0 (two lengths)."""
    found = []
    for a in range(length // 3 + 1):
        b = np.arange(max(a, 1), (length - a) // 2 + 1)
        found.append(np.stack([np.full(len(b), a), b, length - a - b], axis=1))
    return np.concatenate(found)


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeat counts whose patterns use up the histogram as nearly as possible.

    Multiplicative steps lower the squared error and never leave the non-negative range.
    """
    used = (patterns > 0) & (histogram[patterns] > 0)
    possible = (used | (patterns == 0)).all(axis=1)
    wanted = np.where(patterns > 0, histogram[patterns], 0).sum(axis=1)
    repeats = np.where(possible, 1.0, 0.0)
    for _ in range(steps):
        filled = sum(np.bincount(patterns[:, j], repeats, len(histogram)) for j in range(patterns.shape[1]))
        filled[0] = 0
        repeats *= wanted / np.maximum(filled[patterns].sum(axis=1), 1e-12)
    return repeats


def plan_packing(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``histogram[n]`` pieces of each length n (up to the last index) into sequences: (lengths, how many)."""
    length, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((length,), int(left[length]))] if left[length] else []
    left[length] = left[0] = 0
    if left.any():
        patterns = exact_patterns(length)
        repeats = fit_patterns(left.astype(float), patterns)
        for i in np.argsort(-repeats, kind="stable")[: int((repeats >= 0.5).sum())]:
            parts = [int(n) for n in patterns[i] if n]
            times = min(int(repeats[i] + 0.5), *(int(left[n]) // parts.count(n) for n in parts))
            if times > 0:
                plan.append((tuple(parts), times))
                for n in parts:
                    left[n] -= times
    return plan + best_fit(left)


def best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces longest first, each into the fullest sequence that still takes it; alike ones together."""
    length = len(left) - 1
    rooms: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(length + 1)]
    for n in range(length, 0, -1):
        waiting = int(left[n])
        while waiting:
            room = next((r for r in range(n, length) if rooms[r]), None)
            if room is None:
                fit = length // n
                for parts, times in ((fit, waiting // fit), (waiting % fit, 1)):
                    if parts and times:
                        rooms[length - parts * n].append(((n,) * parts, times))
                break
            held, alike = rooms[room].pop()
            times = min(alike, waiting)
            if alike > times:
                rooms[room].append((held, alike - times))
            rooms[room - n].append(((*held, n), times))
            waiting -= times
    return [kind for kinds in rooms for kind in kinds]


def token_pieces(
    documents: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text",
    length: int = SEQUENCE_LENGTH, keep_ids: bool = True,
) -> DataFrame:
    """The pieces of every document: its id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if kept, ``ids``.

    Ids are 32-bit little-endian numbers, closed by the end id.  Only documents longer than ``length``
    are cut: the first piece takes what is left over, the others are full.  ``task`` and ``rank`` number
    the pieces of each length within the task that made them.
    """
    names = [id_column, "piece", "start", "length", "ids_crc32", "task", "rank", *["ids"] * keep_ids]
    added = "piece int, start long, length long, ids_crc32 long, task int, rank long" + ", ids binary" * keep_ids
    rows = documents.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string"))
    schema = StructType([rows.schema.fields[0], *StructType.fromDDL(added).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            for a, b, texts in slices(batch[1], ENCODE_BYTES):
                ids, offsets = encoder(tokenizer).encode(texts)
                size = np.diff(offsets)
                pieces = -(-size // length)
                owner = np.repeat(np.arange(len(size)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = size - (pieces - 1) * length
                start = np.where(number == 0, 0, first[owner] + (number - 1) * length)
                taken = np.where(number == 0, first[owner], length)
                by_length = np.argsort(taken, kind="stable")
                found, begins, counts = np.unique(taken[by_length], return_index=True, return_counts=True)
                rank = np.empty(len(taken), np.int64)
                rank[by_length] = np.arange(len(taken)) - np.repeat(begins - seen[found], counts)
                seen[found] += counts
                raw, at = memoryview(ids.tobytes()), (offsets[owner] + start) * 4
                parts = [raw[x : x + 4 * n] for x, n in zip(at.tolist(), taken.tolist())]
                columns = [
                    batch[0].slice(a, b - a).take(pa.array(owner)),
                    pa.array(number.astype(np.int32)), pa.array(start), pa.array(taken),
                    pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    pa.array(np.full(len(owner), task, np.int32)), pa.array(rank),
                ]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.binary())] * keep_ids, names)

    return bound_batches(rows).mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer: str, *, id_column: str = "doc_id", length: int = SEQUENCE_LENGTH, **options) -> DataFrame:
    """Every piece of every document with the ``sequence_id`` it is packed in and its ``offset`` there.

    Null and empty texts are packed as their end id alone; repeated rows are packed once each.  See
    ``token_pieces`` for the other columns and options.
    """
    pieces = written(token_pieces(documents, tokenizer, id_column=id_column, length=length, **options), "pieces")
    counts = written(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    # at most one row for each length up to that of a sequence
    histogram = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.length] = row.pieces
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    # for each part of each pattern: its length, the first piece of that length it takes, sequence and place
    parts, used, sequences = [], np.zeros(length + 1, np.int64), 0
    for lengths, times in plan_packing(histogram):
        place = 0
        for n in lengths:
            parts.append((n, used[n], sequences, place))
            used[n] += times
            place += n
        sequences += times
    table = np.array(sorted(parts), np.int64).reshape(-1, 4)
    sent = documents.sparkSession.sparkContext.broadcast(table)
    # the counts are the small side of each partition; a hash join spares sorting the ids
    numbered = pieces.join(before.hint("shuffle_hash"), ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before")).drop("task", "before")
    schema = StructType(numbered.schema.fields + StructType.fromDDL("sequence_id long, offset long").fields)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        # lengths and ranks as one ordered number
        keys = table[:, 0] * (1 << 50) + table[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            part = table[np.searchsorted(keys, batch["length"].to_numpy() * (1 << 50) + rank, "right") - 1]
            added = [pa.array(part[:, 2] + rank - part[:, 1]), pa.array(part[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return numbered.mapInArrow(assign, schema).select(
        *[F.col(f"`{c}`") for c in pieces.columns if c not in ("task", "rank")], "sequence_id", "offset"
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence end to end, from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 1024 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"), tokenizer_path(), keep_ids=False)
