"""Document fingerprints from closed syncmers: anchors that depend on nothing but their own words.

A run of ``RUN`` words is an anchor if the lowest of its word hashes is its first or last one.  The same
run is an anchor in every text that has it, so shared passages share anchors however the rest differs,
and the difference of their positions tells how far a passage has moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import pack, unpack
from ordertide.session import load

#: Words in a run.
RUN = 4
#: An anchor is 39 bits of hash above 24 bits of position, written as 16 hexadecimal digits.
HASH_BITS, POSITION_BITS = 39, 24


def anchors(text: Column) -> Column:
    """All distinct anchors of a text as an array of longs, by hash, each with its first position in words.

    Null and white-space texts have none; a text of fewer than ``RUN`` words has one, of all its words.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t\n\x0b\f\r]+"), "")

    def found(hashes: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            *inner, last = (F.get(hashes, i + j) for j in range(1, RUN))
            kept = F.xxhash64(first, *inner, last).bitwiseAND((1 << HASH_BITS) - 1)
            position = i.cast("long").bitwiseAND((1 << POSITION_BITS) - 1)
            at_edge = F.least(first, last) <= F.least(*inner)
            return F.when(
                F.when(last.isNull(), i == 0).otherwise(at_edge), F.shiftleft(kept, POSITION_BITS).bitwiseOR(position)
            )

        return F.sort_array(F.array_compact(F.transform(hashes, anchor)))

    def first_of_each(ordered: Column) -> Column:
        new = lambda a, i: F.shiftright(a, POSITION_BITS) != F.shiftright(F.get(ordered, i - 1), POSITION_BITS)
        return F.filter(ordered, lambda a, i: (i == 0) | new(a, i))

    # each step binds its input once, as the variable of a one-element transform
    ordered = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), found)
    return F.get(F.transform(ordered, first_of_each), F.lit(0))


def as_fingerprint(found: Column) -> Column:
    """Anchors as a string of 16 hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text: all its anchors.  Equal texts have equal fingerprints."""
    return as_fingerprint(anchors(text))


def anchor_likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, from 0 to 1, of the anchors of both together.

    A common anchor counts if another one has moved by the same number of words, as in a shared passage,
    or if it is all that one of the texts has.  Two texts without anchors are alike.
    """
    side = lambda found, bit: F.transform(found, lambda x: F.shiftleft(x, 1).bitwiseOR(F.lit(bit).cast("long")))

    def place(x: Column) -> Column:
        position = F.shiftright(x, 1).bitwiseAND((1 << POSITION_BITS) - 1)
        return F.when(x.bitwiseAND(1) == 0, position).otherwise(-position)

    def moves(both: Column) -> Column:
        def move(x: Column, i: Column) -> Column:
            before = F.get(both, i - 1)
            same = F.shiftright(x, POSITION_BITS + 1) == F.shiftright(before, POSITION_BITS + 1)
            return F.when(same, place(x) + place(before))

        return F.sort_array(F.array_compact(F.transform(both, move)))

    def agreeing(moved: Column) -> Column:
        return F.size(F.filter(moved, lambda m, i: (m == F.get(moved, i - 1)) | (m == F.get(moved, i + 1)) | alone))

    alone = F.least(F.size(a), F.size(b)) == 1
    both = F.array(F.sort_array(F.concat(side(a, 0), side(b, 1))))
    pair = F.transform(F.transform(both, moves), lambda moved: F.struct(agreeing(moved).alias("n"), F.size(moved).alias("met")))
    found = F.get(pair, F.lit(0))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(found["n"] / (F.size(a) + F.size(b) - found["met"]))


def likeness(a: Column, b: Column) -> Column:
    """``anchor_likeness`` of two fingerprints."""
    digits = lambda prints: F.regexp_extract_all(prints, F.lit("(.{16})"), F.lit(1))
    read = lambda prints: F.transform(digits(prints), lambda x: F.conv(x, 16, 10).cast("long"))
    pair = F.array(F.struct(read(a).alias("a"), read(b).alias("b")))
    return F.get(F.transform(pair, lambda p: anchor_likeness(p["a"], p["b"])), F.lit(0))


def with_next(documents: DataFrame, columns: list[str], *, id_column: str = "doc_id") -> DataFrame:
    """Every row with ``next_{column}``: the value in the row of the next lower id (after the lowest: the highest).

    The ids are cut into blocks at some of their own values.  The first row of a block also goes to the
    block before it, so all rows move once and no block needs another.  Null ids come last.
    """
    blocks = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_ = F.col(f"`{id_column}`")
    steps = [i / blocks for i in range(1, blocks + 1)]
    edges = documents.agg(F.percentile_approx(id_, steps, 100 * blocks), F.max(id_)).first()
    firsts = sorted({x for x in [*(edges[0] or []), edges[1]] if x is not None}, reverse=True) or [0]
    edge = F.array(*[F.lit(x) for x in firsts])
    own = F.when(id_.isNull(), len(firsts) - 1).otherwise(F.size(F.filter(edge, lambda x: x >= id_)) - 1)
    rows = pack(documents, id=id_, block=own)
    here = F.struct(F.col("block"), F.lit(0).alias("guest"))
    before = F.struct(F.pmod(F.col("block") - 1, F.lit(len(firsts))).alias("block"), F.lit(1).alias("guest"))
    to = F.when(F.array_contains(edge, F.col("id")), F.array(here, before)).otherwise(F.array(here))
    sent = rows.select("row", "id", F.explode(to).alias("to")).select("row", "id", "to.*")
    order = Window.partitionBy("block").orderBy("guest", F.col("id").desc_nulls_last())
    seen = sent.withColumn("next", F.lead("row").over(order)).where("guest = 0")
    return unpack(seen, **{f"next_{c}": F.col("next").getField(c) for c in columns})


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all ``documents``, each also with its latter half replaced, and compare neighbours."""
    texts = load(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # anchors take more room than their text, so they are found after the rows have moved
    pairs = with_next(texts, ["text"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    return (
        pairs.select("doc_id", "text", "next_text", n.cast("long").alias("n_chars"), edited.alias("edited"))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            anchors(F.col("text")).alias("own"), anchors(F.col("edited")).alias("changed"), anchors(F.col("next_text")).alias("next"),
        )
        .select(
            "doc_id", "n_chars", "edited_sha256",
            as_fingerprint(F.col("own")).alias("fingerprint"), as_fingerprint(F.col("changed")).alias("edited_fingerprint"),
            anchor_likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            anchor_likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )
