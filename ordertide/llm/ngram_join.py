"""N-gram Jaccard self-join: documents that share at least 80 % of their five-word shingles.

MinHash bands propose candidates: documents meet where all values of a band agree.  Every value has a
hash function of its own, so a pair's chance to meet depends on its similarity only, not on the length of
the texts, and bands are as long as the wanted share of pairs at the threshold allows.  Documents that
meet form candidate groups, in which every pair is verified exactly, in blocks, so that no group has to
fit one task and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.tables import bound_batches, pack, unpack, written
from ordertide.llm.text_batches import Texts, mix, slices, windows
from ordertide.session import load

WORDS = 5
THRESHOLD = 0.8
BANDS = 32
#: Most MinHash values in a band.
LONGEST_BAND = 16
#: Share of pairs at the threshold that the bands should propose.
RECALL = 0.9999
#: A verification task takes two blocks of at most about so many texts and shingles each.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_000_000
#: Shingles in at most so many texts of a block pair are counted pair by pair, others by matrix product.
RARE = 8


def band_length(threshold: float, bands: int, longest: int, recall: float) -> int:
    """The most values a band can have so that pairs at the threshold still meet in some band often enough."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** bands < recall:
        length -= 1
    return length


def shingle_sets(texts: Texts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end, and the offsets between texts."""
    starts, ends, first = texts.words()
    at, hashes = windows(texts.hashes(starts, ends), first, words)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))[at]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def minhash(shingles: np.ndarray, offsets: np.ndarray, values: int) -> np.ndarray:
    """The lowest hash of each text's shingles by each of ``values`` hash functions, one row a text.

    Texts without shingles have zeros.
    """
    salts = mix(np.arange(1, 2 * values + 1, dtype=np.uint64))
    lowest = np.zeros((values, len(offsets) - 1), np.uint64)
    held = np.flatnonzero(np.diff(offsets))
    if len(held):
        for row, flip, factor in zip(lowest, salts[:values], salts[values:] | np.uint64(1)):
            row[held] = np.minimum.reduceat((shingles ^ flip) * factor, offsets[held])
    return lowest.T


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """For each text and band a hash of the band's number and its values."""
    keys = np.empty((len(signatures), bands), np.uint64)
    for band, columns in enumerate(np.split(signatures.T, bands)):
        keys[:, band] = np.uint64(band + 1)
        for column in columns:
            keys[:, band] = mix(keys[:, band] * np.uint64(31) ^ column)
    return keys


def _linked(shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of texts reach the threshold: an exact matrix, without the diagonal."""
    n = len(sizes)
    shared = np.zeros(n * n, np.float32)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    counts = np.diff(np.append(begins, len(shingles)))
    for k in range(2, RARE + 1):
        texts = owner[begins[counts == k][:, None] + np.arange(k)]
        for i in range(k):
            for j in range(i + 1, k):
                np.add.at(shared, texts[:, i] * n + texts[:, j], 1)
    shared = shared.reshape(n, n)
    shared = shared + shared.T
    common = np.flatnonzero(counts > RARE)
    for part in np.array_split(common, max(1, len(common) // 2048)):
        if len(part):
            held = np.zeros((n, len(part)), np.float32)
            where = np.concatenate([np.arange(b, b + c) for b, c in zip(begins[part], counts[part])])
            held[owner[where], np.repeat(np.arange(len(part)), counts[part])] = 1
            shared += held @ held.T
    np.fill_diagonal(shared, 0)
    return shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3


def _verify(group: pa.Table, threshold: float) -> pa.Table:
    """Links of each text in one pair of blocks, and the lowest text it is tied to there.

    Between two blocks only links from one to the other count, even if all texts here are of one block.
    """
    group = group.sort_by("node").combine_chunks()
    nodes, block = group["node"].to_numpy(), group["own_block"].to_numpy()
    copies = group["copies"].to_numpy().astype(float)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets], np.float32)
    linked = _linked(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes.astype(int)), sizes, threshold)
    np.fill_diagonal(linked, False)
    if group["low"][0] != group["high"][0]:
        linked &= block[:, None] != block[None, :]
    root = np.arange(len(nodes))
    while True:
        near = np.where(linked, root[None, :], len(nodes)).min(axis=1)
        lower = np.minimum(root, near)
        lower = np.minimum(lower, lower[lower])
        if (lower == root).all():
            break
        root = lower
    return pa.table({"node": nodes, "root": nodes[root], "links": (linked @ copies).astype(np.int64)})


def similar_documents(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Every row with ``class_id``, ``n_links`` and ``class_key``, a number that tells classes apart.

    ``n_links`` counts the other rows whose shingle sets have a Jaccard similarity of ``threshold`` or
    more.  Rows joined by links, also through others, have the same ``class_id``: their lowest id.
    Texts of fewer than five words have one shingle; null and white-space texts have none and
    form one class.  A class of null ids has a null ``class_id``.  Repeated rows count as copies.
    """
    id_, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")
    values = BANDS * band_length(threshold, BANDS, LONGEST_BAND, RECALL)
    keyed = documents.select(F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"), text.alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in slices(batch["text"]):
                shingles, offsets = shingle_sets(texts)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
                node = mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
                keys = band_keys(minhash(shingles, offsets, values)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), keys.ravel())
                columns = [batch["text_key"].slice(a, b - a), pa.array(node), pa.array(np.diff(offsets)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "node", "size", "keys"])

    # a node stands for all texts with one set of shingles
    signed = written(bound_batches(keyed).mapInArrow(sign, "text_key long, node long, size long, keys array<long>"), "signatures")
    nodes = written(
        signed.groupBy("node").agg(F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.max("size").alias("size")),
        "nodes",
    )
    met = signed.where("size > 0").select("node", F.explode("keys").alias("key")).distinct()
    hubs = met.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub != top")
    groups = connected_components(met.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    members = nodes.join(groups, "node")
    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = written(
        members.join(blocks, "root").withColumn("own_block", F.pmod(F.hash("node"), F.col("blocks"))), "candidates"
    )

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in slices(batch["text"]):
                shingles, offsets = shingle_sets(texts)
                parts = [shingles[x:y].tobytes() for x, y in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch["text_key"].slice(a, b - a), pa.array(parts, pa.binary())], ["text_key", "shingles"])

    wanted = keyed.join(placed.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
    sets = placed.join(wanted.mapInArrow(shingle, "text_key long, shingles binary"), "text_key")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = sets.select("root", "node", "copies", "own_block", "shingles", other.alias("other")).select(
        "root", F.least("own_block", "other").alias("low"), F.greatest("own_block", "other").alias("high"),
        "node", "copies", "own_block", "shingles",
    )
    verified = written(
        paired.groupBy("root", "low", "high").applyInArrow(
            lambda group: _verify(group, threshold), "node long, root long, links long"
        ),
        "links",
    )
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classed = nodes.join(links, "node", "left").join(classes, "node", "left").select(
        "node", F.coalesce("root", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    of_text = signed.select("text_key", "node").distinct().join(classed, "node")
    ids = documents.select(id_.alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"))
    lowest = ids.join(of_text, "text_key").groupBy("class").agg(F.min("id").alias("class_id"))
    found = written(of_text.join(lowest, "class").select("text_key", "class", "class_id", "n_links"), "classes")
    rows = pack(documents, text_key=F.xxhash64(F.coalesce(text, F.lit(""))))
    return unpack(
        rows.join(found, "text_key"), class_id=F.col("class_id"), n_links=F.col("n_links"), class_key=F.col("class")
    )


def one_of_each_class(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each class of similar documents: that of the lowest id, with the columns of ``documents``."""
    found = similar_documents(documents, id_column=id_column, text_column=text_column)
    first = found.where(F.col(f"`{id_column}`").eqNullSafe(F.col("class_id"))).dropDuplicates(["class_key"])
    return first.select(*[F.col(f"`{c}`") for c in documents.columns])


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of all ``documents``."""
    found = similar_documents(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "n_links")
