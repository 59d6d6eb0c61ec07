"""Packing documents into as few fixed-length training sequences as possible.

Each sequence is filled by minimum bin slack: it takes the longest piece left
and then the combination of pieces that leaves the least room, found by
subset-sum dynamic programming over a bitset of reachable lengths.  That
combination is removed and the next sequence is filled.

Only lengths matter for this, and a length is at most the capacity.  So the
plan is made from one count per length, however many documents there are: a
combination is repeated as often as its lengths last, which leaves a few
thousand distinct combinations at most.  The pieces then find their places by
their rank among the pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import default_tokenizer, read_documents
from cartwheel.llm.tokens import encode_whole, open_encoder
from cartwheel.session import new_work_dir

CAPACITY = 2048
SEPARATOR_ID = 0


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter:
    """The longest length, and with it what fills ``capacity`` best.

    ``counts`` says how many pieces of each length there are.  Returns how
    many of each length to take.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reach, trail = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, step = min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            take = min(step, left)
            trail.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, step = left - take, step * 2
        if reach >> room & 1:
            break
    chosen, filled = Counter({longest: 1}), reach.bit_length() - 1
    for length, take, before in reversed(trail):
        if not before >> filled & 1:
            chosen[length] += take
            filled -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank among equal lengths.

    A row covers the pieces of ``length`` from rank ``first_rank`` on: ``each``
    of them in every sequence from ``first_sequence`` on, side by side from
    ``offset``.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, each in chosen.items():
            rows.append((length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    columns = ["length", "first_rank", "each", "first_sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype=np.int64).sort_values(["length", "first_rank"], ignore_index=True)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator_id: int) -> DataFrame:
    """Token ids of every document and the separator, in pieces that fit.

    Only documents over ``capacity`` are cut; the first piece takes what the
    full ones leave.  ``part`` and ``nth`` number the pieces of equal length
    within each task.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = open_encoder(tokenizer)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode_whole(encoder, text), np.uint32(separator_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append((key, piece, start, end - start, ids[start:end].tobytes(), part, seen[end - start]))
                    seen[end - start] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start bigint, length bigint, ids binary, part int, nth bigint"
    return texts.mapInPandas(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that ``cut_pieces`` made and
    that were written since, so that ``part`` and ``nth`` are fixed."""
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # At most one row per length up to the capacity.
    totals = pieces.groupBy("length").count().collect()
    plan = plan_sequences({r["length"]: r["count"] for r in totals}, capacity)
    starts = plan["length"].to_numpy(), plan["first_rank"].to_numpy()
    # Lengths and ranks in one sortable number.
    scale = max((r["count"] for r in totals), default=0) + 1
    marks = starts[0] * scale + starts[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("before") + batch.pop("nth")
            row = plan.iloc[np.searchsorted(marks, batch["length"] * scale + rank, side="right") - 1]
            ahead = rank.to_numpy() - row["first_rank"].to_numpy()
            each = row["each"].to_numpy()
            batch["sequence_id"] = row["first_sequence"].to_numpy() + ahead // each
            batch["offset"] = row["offset"].to_numpy() + ahead % each * batch["length"]
            yield batch

    columns = [c for c in pieces.columns if c != "part"]
    ranked = pieces.join(ranks, ["length", "part"]).select(*columns, "before")
    kept = [f for f in ranked.schema if f.name not in ("before", "nth")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return ranked.mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, separator_id: int = SEPARATOR_ID
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids`` (little-endian 4-byte numbers),
    ``sequence_id`` and ``offset`` (its place there, without gaps).  A null
    text is empty: its piece is the separator alone.  Repeated rows are packed
    as often as they occur; other columns are left out.
    """
    folder = new_work_dir(docs.sparkSession, "token-pieces")
    cut_pieces(docs, tokenizer, capacity, separator_id).write.parquet(folder)
    return place_pieces(docs.sparkSession.read.parquet(folder), capacity)


def run_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; a checksum stands for the ids of each piece."""
    folder = new_work_dir(spark, "token-pieces")
    cut_pieces(
        read_documents(spark, data_dir), tokenizer or default_tokenizer(), CAPACITY, SEPARATOR_ID
    ).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(slim, CAPACITY)
