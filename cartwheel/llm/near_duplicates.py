"""Groups of near-duplicate documents, by b-bit MinHash.

Documents are linked if the Jaccard similarity of their word shingles is at
least 0.8, and a group is everything that links connect.  Each document gets
256 minima.  Their values form bands for finding candidates; of each minimum
only the lowest bit is kept, packed, to estimate the similarity of candidates
by bit counts.  Unlike minima share that bit half of the time, which the
estimate corrects.  A second sketch holds, for 1024 slots, whether an odd number
of shingles falls into each; slots that differ between two documents are a lower
bound on the shingles that only one of them has.  What may still be similar
enough is confirmed on the full sets.

No group is ever paired up in full.  Equal sets are one representative, and their
other documents only take over its group in the end.  Each
representative is first compared with the most similar of its buckets' leaders,
which joins most of a large group; then only members of one bucket that are
still apart are compared.  Candidates are not capped.  A pair at exactly 0.8
misses every band with a chance of 1 in 7 million, and is estimated too low
with one of about 1 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_documents
from cartwheel.session import ensure_checkpoint_dir, new_work_dir

SIMILARITY_PERCENT = 80
MINIMA = 256
BANDS, BAND_MINIMA = 40, 5
# Five standard deviations of the estimate below the similarity asked for.
MIN_ESTIMATE = 0.6
# Ids sent to every executor to pick texts before they are shuffled; more are joined.
BROADCAST_IDS = 2_000_000
# Parts that the copies of one set are dealt into, so that no task gets them all.
COPY_PARTS = 1000
# Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 1 << 14
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, size=(2, MINIMA), dtype=np.uint64)
MULTIPLIERS, OFFSETS = _SEEDS[0] | np.uint64(1), _SEEDS[1]
BITS = [f"bits_{i}" for i in range(MINIMA // 64)]
SLOTS = 1024
ODD = [f"odd_{i}" for i in range(SLOTS // 64)]
SKETCHES = ["n_shingles", *BITS, *ODD]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words.

    Only A to Z are lower-cased, and only ASCII white space separates words.  A
    shorter text is one shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), BLOCK):
        values = shingles[i : i + BLOCK, None] * MULTIPLIERS + OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    # The lowest bits of such products are too regular to be kept as they are.
    return (least ^ (least >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(7)


def odd_slots(shingles: np.ndarray) -> np.ndarray:
    """One bit for each slot: whether an odd number of shingles falls into it."""
    counts = np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def sign(docs: DataFrame, words: int) -> DataFrame:
    """Set size, a digest of the set, both sketches and band keys of each document."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, words)
                if not len(found):
                    rows.append((key, 0, None, None, *[0] * len(BITS + ODD)))
                    continue
                least = minima(found)
                packed = np.packbits((least & np.uint64(1)).astype(np.uint8)).view(np.int64)
                bands = least[: BANDS * BAND_MINIMA].reshape(BANDS, BAND_MINIMA)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(bands)]
                rows.append((key, len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), keys, *packed.tolist(), *odd_slots(found).tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", *BITS, *ODD])

    schema = "doc_id bigint, n_shingles bigint, digest string, bands array<bigint>, " + ", ".join(f"{b} bigint" for b in BITS + ODD)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(signed, schema)


def _unlike_bits(a: str, b: str, columns: list[str]) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in columns))


def estimate(a: str, b: str) -> Column:
    """Similarity of the rows aliased ``a`` and ``b``, corrected for chance agreement."""
    return 1 - 2 * _unlike_bits(a, b, BITS) / F.lit(MINIMA)


def most_similar(a: str, b: str) -> Column:
    """The highest similarity in percent that the rows' odd slots leave possible."""
    both, unlike = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"), _unlike_bits(a, b, ODD)
    return 100 * (both - unlike) / (both + unlike)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether both sketches allow the similarity asked for."""
    both, unlike = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"), _unlike_bits(a, b, ODD)
    return ((100 + percent) * unlike <= (100 - percent) * both) & (estimate(a, b) >= MIN_ESTIMATE)


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose full sets are similar enough."""
    spark = docs.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id", "left_semi")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(t, words).tobytes() for t in batch.pop("text")]
            yield batch

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[linked, ["a", "b"]]

    folder = new_work_dir(spark, "shingle-sets")
    texts.mapInPandas(sets, "doc_id bigint, shingles binary").write.parquet(folder)
    stored = spark.read.parquet(folder)
    with_a = pairs.join(stored.toDF("a", "set_a"), "a")
    return with_a.join(stored.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b").mapInPandas(compare, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the smallest id that its edges ``a``, ``b`` lead to.

    Every id is tied to the least one near it, first through its larger and
    then through its smaller neighbours, until nothing changes.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        moved = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        links = moved.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest ``doc_id`` of the group, whose document is
    the one to keep.  Texts without words, nulls included, stay alone.  Rows
    without a ``doc_id`` are kept and link to nothing; rows that repeat one are
    one document.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "signatures")
    sign(docs, words).write.parquet(folder)
    signed = spark.read.parquet(folder)

    # Equal sets: the smallest id stands for all.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part")
    known = signed.where("doc_id is not null and digest is not null").select("*", part)
    parts = known.groupBy("digest", "part").agg(F.min("doc_id").alias("least"))
    first = parts.groupBy("digest").agg(F.min("least").alias("first_id"))
    # An id with several sets ties them together.
    text_hash = F.xxhash64("digest")
    repeated = known.groupBy("doc_id").agg(F.min(text_hash).alias("low"), F.max(text_hash).alias("high")).where("low <> high")
    tied = known.join(repeated, "doc_id").join(first, "digest").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    stand_ins = known.join(first.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])

    sketches = stand_ins.select("doc_id", *SKETCHES)
    rows = stand_ins.select("doc_id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = rows.join(shared, "bucket").checkpoint()

    to_leader = members.where("doc_id <> leader").select("doc_id", "leader").distinct().join(sketches, "doc_id")
    rated = to_leader.alias("x").join(sketches.alias("y"), F.col("x.leader") == F.col("y.doc_id")).where(may_link("x", "y", percent))
    closest = rated.groupBy("x.doc_id").agg(F.max_by("x.leader", F.struct(most_similar("x", "y"), "x.leader")).alias("leader"))
    links = confirm(closest.toDF("a", "b").checkpoint(), docs, words, percent).checkpoint()

    # Whoever shares a bucket and is still apart: all but the bucket's largest
    # group are compared with its other members.
    groups = components(links)
    placed = members.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
    mixed = largest.where("groups > 1").select("bucket", F.col("top.component").alias("main"))
    apart = placed.join(mixed, "bucket").checkpoint().join(sketches, "doc_id")
    others = apart.where("component <> main")
    across = others.alias("x").join(
        apart.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & may_link("x", "y", percent),
    )
    more = across.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()
    links = links.union(confirm(more.checkpoint(), docs, words, percent))

    groups = components(links.union(tied))
    sets = first.join(groups, F.col("first_id") == F.col("id"), "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    by_part = parts.join(sets, "digest").select("digest", "part", "component")
    placed = known.join(by_part, ["digest", "part"]).where("doc_id <> component").select("doc_id", "component").distinct()
    found = signed.select("doc_id", "n_shingles").dropDuplicates(["doc_id", "n_shingles"]).join(placed, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over two-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), words=2)
