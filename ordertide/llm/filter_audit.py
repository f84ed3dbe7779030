"""How corpus filters interact: what each removes, in every order in which they could run.

Documents arrive as a stream of files, in micro-batches.  Per part of the corpus, counters hold how many
documents fail which set of filters.  One filter removes copies: all but the document with the lowest id of each
text.  The lowest id so far is kept for every text; when a lower one arrives later, the earlier original is taken
back out of its part's counters and counted again as a copy.  The counters then give every order's figures.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import fresh_dir, load
from ordertide.sources.tables import append_table, read_if_exists, write_table
from ordertide.streaming.medallion import run_available_now

#: Bytes of files that a micro-batch holds for each core of the cluster.
BYTES_PER_CORE = 16 << 20
#: What the counters hold for each part and set of failed filters.
COUNTS = ("n", "good", "toxic")


class FilterAudit:
    """Counters and lowest ids of an audit, kept below ``root`` so that later runs go on from there.

    ``checks`` maps one-letter filter names to conditions on the arriving columns that are true where a document
    fails; ``copies`` is the letter of the filter of copies.  ``labels`` has the columns id, good and toxic (both
    boolean) for some documents.

    A null condition means that the document passes; a null part is ``''``; a null text equals an empty one.  Rows
    that are alike in id, text and part are one document given again, not copies.  If two parts give the same
    id and text, the first part by value has the original.  A document without an id is neither a copy nor an original.
    """

    def __init__(
        self,
        root: str,
        checks: Mapping[str, Column],
        copies: str,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        part_column: str = "source",
    ):
        self.root, self.labels, self.spark = root, labels, labels.sparkSession
        self.bits = {name: 1 << i for i, name in enumerate([*checks, copies])}
        self.copy = self.bits[copies]
        failed = sum((F.when(condition, self.bits[name]).otherwise(0) for name, condition in checks.items()), F.lit(0))
        text, part = F.coalesce(F.col(f"`{text_column}`"), F.lit("")), F.col(f"`{part_column}`").cast("string")
        self.columns = {
            "id": F.col(f"`{id_column}`"), "text_key": F.unhex(F.sha2(text, 256)), "part": F.coalesce(part, F.lit("")), "failed": failed
        }

    def run(self, arriving: DataFrame) -> None:
        """Count all files of the stream that no earlier run has counted, and stop."""
        small = arriving.select(*[column.alias(name) for name, column in self.columns.items()])
        run_available_now(small.writeStream.foreachBatch(self._count).option("checkpointLocation", f"{self.root}/_chk"))

    def _done(self) -> dict[int, str]:
        """Folders of the batches counted so far."""
        log = read_if_exists(self.spark, f"{self.root}/batches", "batch_id long, path string")
        return {} if log is None else {r.batch_id: r.path for r in log.collect()}

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's changes to a folder of its own, which counts once the list of batches names it."""
        done = self._done()
        if batch_id in done:  # counted before the stream could note it
            return
        path = fresh_dir(self.spark, "audited-batch")
        write_table(batch, f"{path}/rows")
        labels = self.labels.groupBy("id").agg(*[F.max(F.col(c).cast("int")).alias(c) for c in ("good", "toxic")])
        rows = self.spark.read.parquet(f"{path}/rows").join(labels, "id", "left")
        marks = [F.count(F.when(F.col(c) == 1, True)).alias(c) for c in ("good", "toxic")]
        write_table(rows.groupBy("id", "text_key", "part", "failed").agg(F.count("*").alias("n"), *marks), f"{path}/documents")
        documents = self.spark.read.parquet(f"{path}/documents")
        write_table(self._originals(documents, [f"{p}/originals" for p in done.values()]), f"{path}/originals")
        originals = self.spark.read.parquet(f"{path}/originals")

        # every document with an id counts as a copy at first; originals are then counted as such
        as_copy = F.col("failed") + F.when(F.col("id").isNotNull(), self.copy).otherwise(0)
        deltas = documents.select("part", as_copy.alias("failed"), *COUNTS)
        for record, sign in (("original", 1), ("earlier", -1)):
            moved = originals.where(F.col(record).isNotNull()).select(f"{record}.*")
            for copy, times in ((0, sign), (self.copy, -sign)):
                deltas = deltas.unionByName(
                    moved.select("part", (F.col("failed") + copy).alias("failed"), *[(F.col(c) * times).alias(c) for c in COUNTS])
                )
        write_table(deltas.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS]), f"{path}/counters")
        row = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(path).alias("path"))
        append_table(row, f"{self.root}/batches")

    def _originals(self, documents: DataFrame, known: list[str]) -> DataFrame:
        """(text_key, original, earlier) of every text whose original changes with these documents."""
        record = F.struct("id", "part", "failed", *COUNTS)
        new = documents.where("id is not null").groupBy("text_key").agg(F.min(record).alias("new"))
        if not known:
            return new.select("text_key", F.col("new").alias("original"), F.lit(None).cast(new.schema["new"].dataType).alias("earlier"))
        # a text's latest original has its lowest id or, where a document was given again, more rows
        latest = F.struct("original.id", "original.part", -F.col("original.n"))
        earlier = self.spark.read.parquet(*known).groupBy("text_key").agg(F.min_by("original", latest).alias("earlier"))
        place = lambda r: F.struct(f"{r}.id", f"{r}.part")
        again = F.struct("new.id", "new.part", "new.failed", *[(F.col(f"new.{c}") + F.col(f"earlier.{c}")).alias(c) for c in COUNTS])
        changed = new.join(earlier, "text_key", "left").where(F.col("earlier").isNull() | (place("new") <= place("earlier")))
        return changed.select("text_key", F.when(place("new") == place("earlier"), again).otherwise(F.col("new")).alias("original"), "earlier")

    def counters(self) -> DataFrame:
        """(part, failed, n, good, toxic): documents of a part by the set of filters they fail, as a sum of bits."""
        done = self._done()
        schema = "part string, failed int, n long, good long, toxic long"
        if not done:
            return self.spark.createDataFrame([], schema)
        deltas = self.spark.read.parquet(*[f"{p}/counters" for p in done.values()])
        return deltas.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("n != 0")

    def report(self) -> DataFrame:
        """One row per part, filter order and step: documents kept and removed, and the step's filter judged alone.

        removed: lost at this step; redundant: fail its filter, but went earlier; unique_fails: fail no other filter;
        good_lost and toxic_lost: labelled ones among the removed; shapley: removed by this filter, summed over all
        orders.
        """
        every = sum(self.bits.values())
        # passed[s]: documents that pass all filters of set s
        passed = [
            F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) == 0, F.col(c)).otherwise(0)) for s in range(every + 1)]).alias(c)
            for c in COUNTS
        ]
        n = len(self.bits)
        removed_in_all = lambda bit: sum(
            (F.col("n")[s] - F.col("n")[s | bit]) * (factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()))
            for s in range(every + 1) if not s & bit
        )
        parts = self.counters().groupBy("part").agg(*passed).withColumn("sums", F.array(*[removed_in_all(b) for b in self.bits.values()]))
        orders = F.array(*[F.lit("".join(order)) for order in permutations(self.bits)])
        steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
        filters = lambda names: sum((F.when(F.instr(names, name) > 0, bit).otherwise(0) for name, bit in self.bits.items()), F.lit(0))
        at = steps.withColumns({
            "filter": filters(F.substring("filter_order", F.col("step"), F.lit(1))),
            "earlier": filters(F.substring("filter_order", F.lit(1), F.col("step") - 1)),
        })
        after = F.col("earlier") + F.col("filter")
        lost = {c: F.get(c, F.col("earlier")) - F.get(c, after) for c in COUNTS}
        return at.select(
            "part", "filter_order", "step", F.get("n", after).alias("kept"), lost["n"].alias("removed"),
            (F.get("n", F.lit(0)) - F.get("n", F.col("filter")) - lost["n"]).alias("redundant"),
            (F.get("n", F.lit(every) - F.col("filter")) - F.get("n", F.lit(every))).alias("unique_fails"),
            lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"),
            F.get("sums", F.bit_count(F.col("filter") - 1)).alias("shapley"),
        )


def stream_documents(spark: SparkSession, path: str) -> DataFrame:
    """The files of a Parquet table, a folder or a single file, as a stream whose micro-batches keep all cores busy."""
    size = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", size).parquet(f"{path[:-1]}[{path[-1]}]")  # plain paths must be folders


def length_and_symbol_checks(text: Column) -> dict[str, Column]:
    """A: under 200 words; B: under half of the words differ; C: over 2 % capitals; D: markup or code symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.char_length(text) * 2,
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of four text checks and the removal of copies (E), over all ``documents`` by source."""
    labels = load(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    audit = FilterAudit(fresh_dir(spark, "filter-audit"), length_and_symbol_checks(F.col("text")), "E", labels)
    audit.run(stream_documents(spark, f"{tables_dir.rstrip('/')}/documents.parquet"))
    return audit.report()
