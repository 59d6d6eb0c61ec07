"""Groups of near-duplicate documents, by comparing SimHash fingerprints exactly.

A fingerprint has 64 bits, each set if it is set in more than half of the hashes
of a text's word shingles.  Texts link if their fingerprints differ in at most
``RADIUS`` bits, and a group is everything that links connect.

Distinct fingerprints are dealt into tiles by the bits set in their two halves.
Fingerprints differ in at least as many bits as these counts do, so only tiles
whose counts are within the radius are compared, and inside them only runs whose
counts by quarter are.  That leaves about one comparison in 25, each made by
exclusive-or and a bit count in NumPy.  The comparisons still grow with the
square of the distinct fingerprints: nothing is missed, at that price.

A pair of tiles returns a tree for each of its groups, not every link in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.near_duplicates import components
from cartwheel.llm.tables import read_documents
from cartwheel.session import ensure_checkpoint_dir, new_work_dir

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
RADIUS = 3
# Fingerprints of a tile: 128 KB, so a pair of tiles fits into any task.
TILE = 1 << 14
# Shingles counted at a time, so that a very long text needs little memory.
BLOCK = 1 << 16
# A fingerprint held by more than one in this many documents is joined by
# broadcast; there can't be more than this many of them.
FREQUENT = 1000


def simhash(text: str | None) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words.

    Only A to Z are lower-cased, and only ASCII white space separates words.  A
    text of fewer than ``SHINGLE_WORDS`` words is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    total, set_bits = len(words) - size + 1, np.zeros(BITS, dtype=np.int64)
    for i in range(0, total, BLOCK):
        spans = zip(starts[i : min(i + BLOCK, total)].tolist(), ends[i + size - 1 : i + size - 1 + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["fingerprint"] = [simhash(text) for text in batch.pop("text")]
            yield batch

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(marked, "doc_id bigint, fingerprint bigint")


def merge_sets(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give the sets that hold ``x[i]`` and ``y[i]`` one label, for every i.

    A label is the place of one member, never larger than the places it labels.
    """
    while True:
        one, other = labels[x], labels[y]
        apart = one != other
        if not apart.any():
            return
        x, y, one, other = x[apart], y[apart], one[apart], other[apart]
        root = np.arange(len(labels))
        root[np.maximum(one, other)] = np.minimum(one, other)
        while not np.array_equal(root, root[root]):
            root = root[root]
        labels[:] = root[labels]


def link_tiles(a: np.ndarray, b: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the fingerprints of two tiles as all their links would."""
    both = np.concatenate([a, b])
    quarters = np.bitwise_count(both.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    counts, run = np.unique(quarters, axis=0, return_inverse=True)
    run_a, run_b = run[: len(a)], run[len(a) :]
    order, labels = np.argsort(run_a, kind="stable"), np.arange(len(both))
    for rows in np.split(order, np.flatnonzero(np.diff(run_a[order])) + 1):
        near = np.abs(counts - counts[run_a[rows[0]]]).sum(axis=1) <= radius
        others = np.flatnonzero(near[run_b])
        # Rows of one run at a time, in parts that stay in a core's cache.
        for part in np.array_split(rows, len(rows) * len(others) // (1 << 18) + 1):
            hit = np.bitwise_count(a[part, None] ^ b[others]) <= radius
            if hit.any():
                x, y = np.nonzero(hit)
                merge_sets(labels, part[x], len(a) + others[y])
    tied = np.flatnonzero(labels != np.arange(len(labels)))
    return both[tied], both[labels[tied]]


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect distinct fingerprints as all their links would."""
    upper = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    lower = F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    rows = distinct.select("fingerprint", upper.alias("upper"), lower.alias("lower"))
    # At most 33 x 33 rows.
    cells = rows.groupBy("upper", "lower").agg(F.ceil(F.count("*") / TILE).alias("pieces")).checkpoint()
    piece = F.pmod(F.xxhash64("fingerprint"), "pieces")
    tiles = (
        rows.join(F.broadcast(cells), ["upper", "lower"])
        .groupBy("upper", "lower", piece.alias("piece"))
        .agg(F.collect_list("fingerprint").alias("prints"))
        .checkpoint()
    )

    steps = [(u, v) for u in range(RADIUS + 1) for v in range(-RADIUS, RADIUS + 1) if u + abs(v) <= RADIUS and (u, v) >= (0, 0)]
    step = F.explode(F.array(*(F.struct(F.lit(u).alias("u"), F.lit(v).alias("v")) for u, v in steps)))
    numbers = lambda pieces: F.explode(F.sequence(F.lit(0).cast("long"), F.col(pieces) - 1))
    pairs = (
        cells.select("upper", "lower", "pieces", step.alias("step"))
        .select("*", (F.col("upper") + F.col("step.u")).alias("upper_b"), (F.col("lower") + F.col("step.v")).alias("lower_b"))
        .join(F.broadcast(cells.toDF("upper_b", "lower_b", "pieces_b")), ["upper_b", "lower_b"])
        .withColumn("piece", numbers("pieces"))
        .withColumn("piece_b", numbers("pieces_b"))
        .where("step.u <> 0 or step.v <> 0 or piece <= piece_b")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["prints"], batch["prints_b"]):
                x, y = link_tiles(np.asarray(a, dtype=np.int64), np.asarray(b, dtype=np.int64))
                yield pd.DataFrame({"a": x, "b": y})

    with_a = pairs.join(tiles, ["upper", "lower", "piece"]).select("upper_b", "lower_b", "piece_b", "prints")
    with_b = with_a.join(tiles.toDF("upper_b", "lower_b", "piece_b", "prints_b"), ["upper_b", "lower_b", "piece_b"])
    return with_b.select("prints", "prints_b").mapInPandas(compare, "a bigint, b bigint")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """The group of each row: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of the group.  Texts without words,
    nulls included, have the fingerprint 0, which links like any other.  Rows that
    repeat a ``doc_id`` are placed by their own texts.  A row without one gets the
    group of its text, and null if no other row is in it.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "fingerprints")
    add_fingerprints(docs).write.parquet(folder)
    marked = spark.read.parquet(folder)

    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    groups = components(link_fingerprints(firsts))
    placed = firsts.join(groups, F.col("fingerprint") == F.col("id"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = placed.join(least, "component").select("fingerprint", "component_id", "copies").checkpoint()

    # Copies of one text may be a third of all rows: they aren't shuffled to one task.
    frequent = F.broadcast(known.where(F.col("copies") > marked.count() // FREQUENT).drop("copies"))
    columns = ["doc_id", "fingerprint", "component_id"]
    common = marked.join(frequent, "fingerprint").select(columns)
    others = marked.join(frequent, "fingerprint", "left_anti").join(known, "fingerprint").select(columns)
    return common.union(others)


def run_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents, with fingerprints as hexadecimal digits."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return fingerprint_groups(read_documents(spark, data_dir)).withColumn("fingerprint", digits)
