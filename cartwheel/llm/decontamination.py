"""Finding benchmark items inside documents.

A document leaks an item if a window of the item's length in words is at least
0.8 similar to it: the weighted Jaccard similarity of their five-word
shingles, each weighted by how often it occurs.

Windows are compared by 64-bit SimHash fingerprints.  A fingerprint within the
radius differs from the item's in at most ``RADIUS`` bits, so of
``RADIUS + 1`` blocks at least one is equal: joining on length, block number
and block value finds all of them.  The exact similarity then decides.  At a
similarity of 0.8, fingerprints differ in 10 bits, with a deviation of 3; the
radius leaves out less than one such window in 100,000.

A window without any shingle of the benchmark has similarity 0 to every item,
so windows are only laid where such a shingle occurs.

Punctuation and case don't count, and of scripts without spaces each character is a
word.  Items of fewer than five words have no shingle, and their few words also stand
in harmless sentences: they leak where they are a whole line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_documents
from cartwheel.llm.words import shingle_hashes, terms_of
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS = 64
RADIUS = 24
# Rows of the benchmark's shingle table that are sent to every executor; a
# larger table is joined by a shuffle.
BROADCAST_SHINGLES = 5_000_000


def shingles_of(text: Column) -> Column:
    """Hashes of the five-word shingles of a text."""
    return shingle_hashes(terms_of(text), SHINGLE_WORDS)


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in most of the hashes."""

    def vote(done: Column, bit: Column) -> Column:
        ayes = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
        mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return F.when(2 * ayes > F.size(hashes), done.bitwiseOR(mark)).otherwise(done)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), vote)


def blocks(fingerprint: Column) -> Column:
    """The fingerprint in ``RADIUS + 1`` blocks of bits."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *(F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:]))
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of hashes, occurrences counted."""
    count = lambda hashes, h: F.size(hashes) - F.size(F.array_remove(hashes, h))
    add = lambda total, h: total + F.least(count(a, h), count(b, h))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), add)
    return shared / (F.size(a) + F.size(b) - shared)


def find_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of one to four words that are a whole line of a document."""
    terms = terms_of(F.col("text"))
    short = items.select("item_id", terms.alias("terms")).where(F.size("terms").between(1, SHINGLE_WORDS - 1)).distinct()
    if short.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, start int, n_words int, similarity double")
    lines = docs.select("doc_id", F.transform(F.split("text", "\n"), lambda line: terms_of(line)).alias("lines"))
    found = lines.select("doc_id", "lines", F.posexplode("lines").alias("line", "terms")).join(short, "terms")
    before = F.aggregate(F.slice("lines", 1, F.col("line")), F.lit(0), lambda n, line: n + F.size(line))
    return found.groupBy("doc_id", "item_id").agg(
        F.min(before).alias("start"), F.first(F.size("terms")).alias("n_words"), F.lit(1.0).alias("similarity")
    )


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    ``items`` has ``item_id`` and ``text``.  Returns a row per ``doc_id`` and
    ``item_id``: the ``start`` of the most similar window and its length
    ``n_words``, in words, and the ``similarity``.  Null texts and items without
    words match nothing.  Rows that share a ``doc_id`` count as one document.
    """
    # Read three times below.
    known = (
        items.select("item_id", F.size(terms_of(F.col("text"))).alias("n_words"), shingles_of(F.col("text")).alias("shingles"))
        .where(F.size("shingles") > 0)
        .dropDuplicates(["item_id", "shingles"])
        .checkpoint()
    )
    terms = known.select("n_words", F.posexplode("shingles").alias("item_at", "shingle")).distinct()
    terms = F.broadcast(terms) if terms.count() <= BROADCAST_SHINGLES else terms

    met = docs.select("doc_id", F.posexplode(shingles_of(F.col("text"))).alias("at", "shingle")).join(terms, "shingle")
    places = met.groupBy(F.col("doc_id").alias("place_id")).agg(
        F.collect_set(F.struct(F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"), "n_words")).alias("places")
    )
    texts = docs.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("place_id")))
    windows = texts.select("doc_id", "places", shingles_of(F.col("text")).alias("all")).select(
        "doc_id",
        F.inline(
            F.transform(
                "places",
                lambda p: F.struct(
                    p["start"].alias("start"),
                    p["n_words"].alias("n_words"),
                    F.slice("all", p["start"] + 1, p["n_words"] - (SHINGLE_WORDS - 1)).alias("window"),
                ),
            )
        ),
    )
    marked = windows.where(F.size("window") > 0).withColumn("bits", simhash(F.col("window")))
    by_block = marked.select("*", F.posexplode(blocks(F.col("bits"))).alias("block", "value"))
    item_blocks = known.withColumn("item_bits", simhash(F.col("shingles"))).select(
        "*", F.posexplode(blocks(F.col("item_bits"))).alias("block", "value")
    )
    near = (
        by_block.join(item_blocks, ["n_words", "block", "value"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        # Only in the first of the blocks that agree.
        .where(F.array_position(F.zip_with(blocks(F.col("bits")), blocks(F.col("item_bits")), lambda x, y: x == y), True) == F.col("block") + 1)
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("shingles")))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    long_items = near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.similarity"
    )
    return long_items.union(find_lines(docs, items))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in all documents."""
    ensure_checkpoint_dir(spark)
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_leaks(read_documents(spark, data_dir), items)
