"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Every word sequence of up to three words (the prefix) keys a stripe: a counter of the words that follow it.
Tasks count stripes over a few megabytes of text at a time; Spark then merges them element by element.  The
merged stripes hold all that scoring needs: a phrase's count is an entry of its prefix's stripe, and so are
the counts of its parts and of the longer phrases that contain it.

Most sequences of three words or more occur once or twice and would fill the disk.  A sequence can't be more
frequent than the word pairs in it, so the longer ones are counted in a second pass, where all pairs are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertide.llm.tables import bound_batches, written
from ordertide.llm.text_batches import Texts, mix, release_memory
from ordertide.session import load

LONGEST = 4
#: Occurrences from which on a phrase is a candidate.
MIN_COUNT = 30
#: Phrases listed per language.
TOP = 2000
#: Stripes are counted over about this many bytes of text at a time, which bounds a task's memory.
BUFFER_BYTES = 8 << 20
#: A stripe is split into so many parts by its next words, so that no task merges all that follows "the".
PARTS = 64
#: Frequent word pairs are marked in a bitmap of fixed size.  Pairs that share a bit cost some counting, not results.
PAIR_BITS = 1 << 28

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.isin(np.arange(256), (0x20, 0x09))
_CUT = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])

STRIPES = "lang string, prefix string, part int, words array<string>, counts array<long>"
_ARROW = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("part", pa.int32()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def _encode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values of ``codes``: (number of each value, distinct values)."""
    found = pa.array(codes).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_numpy()


def _hashes(strings: pa.Array) -> np.ndarray:
    texts = Texts(strings)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def _pair_bits(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each word pair's place in the bitmap, from the hashes of its language and words."""
    return (mix(mix(mix(lang) + first) + second) % np.uint64(PAIR_BITS)).astype(np.int64)


def _by_prefix(
    langs: pa.Array, phrases: pa.Array, names: pa.Array, part: np.ndarray, prefix: np.ndarray, follower: np.ndarray, count: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Gather counted (prefix, follower) pairs to stripes; both are places in ``phrases`` and ``names``."""
    key = prefix * PARTS + part[follower]
    order = np.argsort(key, kind="stable")
    edges = np.flatnonzero(np.diff(key[order], prepend=-1))
    lists = pa.array(np.append(edges, len(order)).astype(np.int32))
    owners = pa.array(prefix[order][edges])
    stripes = pa.RecordBatch.from_arrays(
        [
            langs.take(owners),
            phrases.take(owners),
            pa.array((key[order][edges] % PARTS).astype(np.int32)),
            pa.ListArray.from_arrays(lists, names.take(pa.array(follower[order]))),
            pa.ListArray.from_arrays(lists, pa.array(count[order])),
        ],
        schema=_ARROW,
    )
    for i in range(0, stripes.num_rows, 1 << 15):
        yield stripes.slice(i, 1 << 15)


def _stripes(langs: pa.Array, texts: pa.Array, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Stripes of some texts: of up to one word, or of two and more where all pairs of words are ``frequent``.

    The number of all words of a language stands at the empty word after no prefix.
    """
    text = Texts(texts)
    data = _LOWER[text.data]
    inside = ~(_BLANK | _CUT)[data]
    starts, ends, first = text.spans(inside)
    if not len(starts):
        return
    cuts = np.cumsum(_CUT[data], dtype=np.int32)
    owner = np.repeat(np.arange(len(text)), np.diff(first))
    linked = np.append((cuts[starts[1:]] == cuts[ends[:-1] - 1]) & (owner[1:] == owner[:-1]), False)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    del data, inside, cuts, starts, ends
    word, names = words.indices.to_numpy(), words.dictionary
    sizes = np.diff(np.frombuffer(names.buffers()[1], np.int32, len(names) + 1, names.offset * 4))
    letters = np.frombuffer(names.buffers()[2], np.uint8)
    part = (np.add.reduceat(letters, np.cumsum(sizes) - sizes, dtype=np.int64) % PARTS).astype(np.int64)

    lang = langs.dictionary_encode()
    gram = lang.indices.to_numpy()[owner].astype(np.int64)
    lang_of, phrases = np.arange(len(lang.dictionary)), pa.array([""] * len(lang.dictionary))
    total = np.bincount(gram, minlength=len(lang_of))
    if frequent is not None:
        hashes, pairs = _hashes(names), np.flatnonzero(linked)
        bits = _pair_bits(_hashes(lang.dictionary)[gram[pairs]], hashes[word[pairs]], hashes[word[pairs + 1]])
        linked[pairs] = frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
    else:
        rows = zip(lang.dictionary.to_pylist(), total.tolist())
        totals = [{"lang": name, "prefix": "", "part": 0, "words": [""], "counts": [n]} for name, n in rows]
        yield pa.RecordBatch.from_pylist(totals, schema=_ARROW)

    at = np.arange(len(word))  # where each sequence starts that is still followed
    longest = 2 if frequent is None else LONGEST
    for size in range(1, longest + 1):
        gram, codes = _encode(gram * len(names) + word[at + size - 1])
        count = np.bincount(gram, minlength=len(codes))
        prefix, follower = np.divmod(codes, len(names))
        if frequent is None or size > 2:
            yield from _by_prefix(lang.dictionary.take(pa.array(lang_of)), phrases, names, part, prefix, follower, count)
        if size < longest:
            ahead = names.take(pa.array(follower))
            phrases = ahead if size == 1 else pc.binary_join_element_wise(phrases.take(pa.array(prefix)), ahead, " ")
            lang_of = lang_of[prefix]
            more = linked[at + size - 1]
            at, gram = at[more], gram[more].astype(np.int64)


def _stripe_counter(frequent: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if frequent is None else frequent.value
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BUFFER_BYTES:
                yield from _stripes(*_joined(held), bitmap)
                held = []
                release_memory()
        if held:
            yield from _stripes(*_joined(held), bitmap)
            release_memory()

    return count


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    return tuple(pa.concat_arrays([b[name] for b in batches]) for name in ("lang", "text"))


def _merged(texts: DataFrame, min_count: int, frequent: Broadcast | None = None) -> DataFrame:
    """Stripes of all texts, merged element by element: (lang, prefix, word, n)."""
    stripes = bound_batches(texts).mapInArrow(_stripe_counter(frequent), STRIPES)
    entries = stripes.repartition("lang", "prefix", "part").select(
        "lang", "prefix", "part", F.explode(F.arrays_zip("words", "counts")).alias("entry")
    )
    merged = entries.groupBy("lang", "prefix", "part", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("n"))
    return written(merged.where((F.col("n") >= min_count) | (F.col("word") == "")).drop("part"), "phrase-counts")


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """The bitmap of the given (lang, prefix, word) pairs; the driver gets its bytes, however many pairs there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_pair_bits(*[_hashes(b[c]) for c in ("lang", "prefix", "word")]))], ["bit"])

    bits = pairs.select("lang", "prefix", "word").mapInArrow(places, "bit long").select((F.col("bit") + 1).alias("bit"))
    blocks = bits.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((PAIR_BITS // 32_768, 4096), np.uint8)
    for row in blocks.collect():  # blocks and places are counted from 1
        bitmap[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def phrase_counts(documents: DataFrame, *, text_column: str, lang_column: str, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, prefix, word, n): how often ``word`` follows ``prefix`` in a language, from ``min_count`` on.

    The row with an empty word counts all words of its language.  Words are runs without blanks, lower-cased
    from A to Z; a sequence doesn't cross punctuation, a line end or the end of a text.  A null language is
    ``und``; a null text has no words.
    """
    texts = documents.select(
        F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"),
    )
    short = _merged(texts, min_count)
    frequent = documents.sparkSession.sparkContext.broadcast(_pair_bitmap(short.where("prefix != ''")))
    return short.unionByName(_merged(texts, min_count, frequent))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(
    documents: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = MIN_COUNT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, best first.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts at the weakest cut), n (all
    words of the language) and score: 2,000,000 * a / (l + r), rounded down.  A phrase is left out if it mostly
    (in 80 % of its places) stands inside one longer phrase.  Ties go to the more frequent phrase, then to the
    first by bytes.  An empty table gives no rows; repeated rows count each time.
    """
    counts = phrase_counts(documents, text_column=text_column, lang_column=lang_column, min_count=min_count)
    totals = counts.where("word = ''").select("lang", F.col("n").alias("all_words"))
    words = F.split("phrase", " ")
    grams = counts.where("word != ''").select(
        "lang", F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word")).alias("phrase"), "n"
    ).withColumn("size", F.size(words))

    # a phrase inside a longer one also is inside one that has a single word more, and that is as frequent or more so
    shorter = F.explode(F.array(F.array_join(F.slice(words, 1, F.col("size") - 1), " "), F.array_join(F.slice(words, 2, F.col("size") - 1), " ")))
    cover = grams.where("size > 2").select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    free = grams.where("size > 1").join(cover, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (_exact("most") * 100 < _exact("n") * 80)
    )
    cuts = free.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    part = lambda side, name: grams.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(2000000BD * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "at.l", "at.r", "at.score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 phrases of each language in ``documents``."""
    return collocations(load(spark, tables_dir, "documents"))
