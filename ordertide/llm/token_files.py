"""Token files with a shared dictionary: small on disk, yet each document can be read alone.

Documents are written in ascending id order, in blocks of a few megabytes.  A block holds one
zstandard frame a document, where each frame ends, and the hash of the dictionary that all frames
share.  The dictionary is trained on serialized ids of a bounded sample.  Blocks are rows of Parquet
files, so Spark's writer commits them and any store that Spark reads will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.llm.tables import bound_batches, written
from ordertide.llm.text_batches import slices
from ordertide.llm.token_ids import ENCODE_BYTES, encoder, tokenizer_path
from ordertide.session import fresh_dir, load

#: Documents that the dictionary is trained on, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 2000
#: Bytes of ids that each of them gives at most: a dictionary of a few thousand ids needs no more.
SAMPLE_BYTES = 8192
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 4 << 20


def _serialized(texts, tokenizer: str) -> tuple[memoryview, np.ndarray]:
    """Ids as 16-bit little-endian numbers if the vocabulary allows, else 32-bit, and the offsets in ids."""
    own = encoder(tokenizer)
    ids, offsets = own.encode(texts)
    return memoryview(ids.astype(_width(len(own.has_space))).tobytes()), offsets


def _width(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def train_dictionary(documents: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text") -> bytes:
    """A zstandard dictionary for serialized ids; empty if the sample is too small to train one."""
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).distinct()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in slices(batch["text"], ENCODE_BYTES):
                raw, offsets = _serialized(texts, tokenizer)
                size = len(raw) // max(int(offsets[-1]), 1)
                parts = [bytes(raw[a * size : min(b * size, a * size + SAMPLE_BYTES)]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["ids"])

    # the ids joined to are at most SAMPLE_DOCUMENTS numbers
    texts = rows.join(F.broadcast(chosen), "id").select("text")
    parts = sorted(r.ids for r in texts.mapInArrow(sample, "ids binary").limit(2 * SAMPLE_DOCUMENTS).collect())
    if len(parts) < 100:
        return b""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, parts)) // 8), parts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode whole texts and write them to a new folder, in ascending id order.

    Null and empty texts are written as the end id alone; null ids come first; repeated rows are each written.
    """
    spark = documents.sparkSession
    trained = train_dictionary(documents, tokenizer, id_column=id_column, text_column=text_column)
    mark = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(mark, bytearray(trained), _width(len(encoder(tokenizer).has_space)))], "hash string, dictionary binary, width string").coalesce(1).write.parquet(f"{path}/dictionary")
    sent = spark.sparkContext.broadcast(trained)
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    id_field = rows.schema.fields[0]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(sent.value) if sent.value else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_dict_id=False, write_checksum=False)
        for batch in batches:
            for a, b, texts in slices(batch["text"], ENCODE_BYTES):
                raw, offsets = _serialized(texts, tokenizer)
                size = len(raw) // max(int(offsets[-1]), 1)
                frames = [packer.compress(raw[x * size : y * size]) for x, y in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), pa.array(np.diff(offsets)), pa.array(frames, pa.binary())],
                    ["id", "n_tokens", "frame"],
                )

    # written first: choosing the ranges of ids reads all rows once more
    kind = StructType([id_field, *StructType.fromDDL("n_tokens long, frame binary").fields])
    frames = written(bound_batches(rows).mapInArrow(compress, kind), "token-frames")
    ordered = frames.repartitionByRange("id").sortWithinPartitions("id").withColumn("file", F.spark_partition_id())
    blocks = StructType.fromDDL(
        "file int, block int, tokens_before long, dictionary string, ids array<long>, n_tokens array<long>, ends array<long>, frames binary"
    )
    blocks["ids"].dataType.elementType = id_field.dataType

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block, before = [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            ids = pa.concat_arrays([x["id"] for x in held])
            tokens = pa.concat_arrays([x["n_tokens"] for x in held])
            frames = [f for x in held for f in x["frame"].to_pylist()]
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = [
                pa.array([held[0]["file"][0].as_py()], pa.int32()), pa.array([block], pa.int32()), pa.array([before]),
                pa.array([mark]), one(ids), one(tokens), one(pa.array(np.cumsum([len(f) for f in frames]))),
                pa.array([b"".join(frames)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, blocks.names)

        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["frame"]).to_numpy())
            start = 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES - size, "right")))
                held.append(batch.slice(start, stop - start))
                size += int(ends[min(stop, batch.num_rows) - 1] - done)
                start = stop
                if start < batch.num_rows or size >= BLOCK_BYTES:
                    yield closed()
                    before += sum(int(np.sum(x["n_tokens"].to_numpy())) for x in held)
                    held, size, block = [], 0, block + 1
        if held:
            yield closed()

    ordered.mapInArrow(gather, blocks).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Documents of token files: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``.

    Tokens are 32-bit little-endian numbers.  With ``ids``, only those documents are decompressed.
    """
    trained = spark.read.parquet(f"{path}/dictionary").first()
    sent = spark.sparkContext.broadcast((bytes(trained.dictionary), trained.width, trained.hash))
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row a file
    totals = blocks.groupBy("file").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    wanted = blocks if ids is None else blocks.where(F.arrays_overlap("ids", F.array(*[F.lit(i) for i in ids])))
    rows = wanted.join(F.broadcast(files), "file").select(
        (F.col("file_start") + F.col("tokens_before")).alias("start"), "dictionary", "ids", "n_tokens", "ends", "frames"
    )
    kind = StructType.fromDDL("id long, start long, n_tokens long, tokens binary")
    kind["id"].dataType = blocks.schema["ids"].dataType.elementType
    only = None if ids is None else set(ids)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, width, mark = sent.value
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["dictionary"][i].as_py() != mark:
                    raise ValueError("a block was written with another dictionary")
                own, counts = batch["ids"][i].values, batch["n_tokens"][i].values.to_numpy()
                ends, frames = batch["ends"][i].values.to_numpy(), memoryview(batch["frames"][i].as_buffer())
                pick = [k for k, x in enumerate(own.to_pylist()) if only is None or x in only]
                starts = batch["start"][i].as_py() + np.cumsum(counts) - counts
                parts = [
                    np.frombuffer(unpacker.decompress(frames[ends[k - 1] if k else 0 : ends[k]]), width).astype("<u4").tobytes()
                    for k in pick
                ]
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(pick, pa.int64())), pa.array(starts[pick]), pa.array(counts[pick]), pa.array(parts, pa.binary())],
                    kind.names,
                )

    return rows.mapInArrow(expand, kind)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``documents`` as token files, read them back, and give each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(load(spark, tables_dir, "documents"), path, tokenizer_path())
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
