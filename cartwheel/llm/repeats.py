"""Removing passages that an earlier document already has.

Texts are compared as bytes through their suffixes: every string of ``LENGTH`` bytes
that also begins in a document with a smaller id is a repeat.

One row per string would be many times the input, so strings are first taken in
runs.  Each string has an anchor, the ``SEED`` bytes in it with the least hash.
Equal strings have equal anchors in equal places, and neighbouring strings mostly
share theirs, which makes a run.  Sampled splitters deal the runs into ranges by
anchor and content, and each range is sorted.

* A run that came in an earlier document is a repeat as a whole.
* A run whose anchor occurs nowhere else has no repeats.
* The others have the anchor in common with a different run and may share some of
  their strings.  Their suffixes are sorted range by range, eight bytes at a time,
  going on only with those that are still equal.

A range can end inside an anchor.  Both sides then leave the first document of every
string they hold open, and these few are compared across the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartwheel.llm.tables import read_documents
from cartwheel.session import write_work_table

LENGTH = 50
SEED_DOUBLINGS = (1, 2, 4, 8)
SEED = 1 + sum(SEED_DOUBLINGS)
# Documents from which the splitters of the ranges are taken.
SAMPLE = 2000
# Runs compared at a time; a larger group is compared across ranges.
BLOCK = 20_000
DOC = ["doc_id", "digest"]


def runs(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of strings and anchor hash of each run of a text."""
    if len(raw) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 3
    value = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    for step in SEED_DOUBLINGS:
        value = (value[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (value[step:] * np.uint64(0xC2B2AE3D27D4EB4F))
        value ^= value >> np.uint64(31)
    # The least 32-bit hash in each window with its place, the first of equal ones.
    least = (value & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(value), dtype=np.uint64)
    span, width = LENGTH - SEED + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(changes(least))
    return starts, np.diff(starts, append=len(least)), (least[starts] >> np.uint64(32)).astype(np.int64)


def hash_content(raw: bytes, starts: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each run, as a signed number."""
    ends = starts + strings + LENGTH - 1
    hashes = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
    return np.array(hashes, dtype=np.uint64).view(np.int64)


def sort_key(anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    """The order of the ranges: by anchor, then by content."""
    return (anchor << 31) | (content >> 33 & 0x7FFFFFFF)


def deal(key: np.ndarray, splitters: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The range of each key.  One that takes up several ranges is dealt over them."""
    low, high = np.searchsorted(splitters, key, "left"), np.searchsorted(splitters, key, "right")
    # By place too: one text can repeat itself very often.
    card = (doc_id * 40503 + start) * 40503 >> 8 & 0xFFFFFF
    return np.where(low == high, low, low + 1 + card % np.maximum(high - low, 1)).astype(np.int32)


def list_runs(docs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``range``, ``anchor``, ``content`` hash, document, ``start`` and ``strings`` of every run."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(raw) for raw in batch["raw"]]
            counts = [len(starts) for starts, _, _ in found]
            content = [hash_content(raw, starts, strings) for raw, (starts, strings, _) in zip(batch["raw"], found)]
            start, strings, anchor = (np.concatenate(column) for column in zip(*found))
            doc_id, content = np.repeat(batch["doc_id"].to_numpy(), counts), np.concatenate(content)
            yield pd.DataFrame(
                {"range": deal(sort_key(anchor, content), splitters, doc_id, start), "anchor": anchor, "content": content, "doc_id": doc_id,
                 "digest": np.repeat(batch["digest"].to_numpy(), counts), "start": start, "strings": strings}
            )

    return docs.select(*DOC, "raw").mapInPandas(
        listed, "range int, anchor bigint, content bigint, doc_id bigint, digest bigint, start bigint, strings bigint"
    )


def sample_splitters(docs: DataFrame, ranges: int) -> np.ndarray:
    """Keys that part the runs into ranges of about equal size, from a sample of documents."""
    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = list_runs(docs.sample(share, seed=1), np.zeros(0, dtype=np.int64))
    key = F.shiftleft("anchor", 31).bitwiseOR(F.shiftright("content", 33).bitwiseAND(0x7FFFFFFF))
    cuts = sample.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5])).first()[0]
    return np.array(cuts or [], dtype=np.int64)[: ranges - 1]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def sort_runs(listed: DataFrame, ranges: int) -> DataFrame:
    """The runs that are repeats as a whole (``settled``), and those that may share strings."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Of the last anchor: runs not given out yet, whether others share it, and
        # the last content with its first document.
        held, opened, before = None, None, None
        for batch in batches:
            anchor, content, doc = (batch[c].to_numpy() for c in ("anchor", "content", "doc_id"))
            new = changes(anchor, content)
            first = doc[np.flatnonzero(new)]
            if before is None:
                # What came in the range before this one isn't known.
                opened = anchor[0]
            elif before[:2] == (anchor[0], content[0]):
                first[0] = before[2]
            first = first[np.cumsum(new) - 1]
            before = (anchor[-1], content[-1], first[-1])
            yield batch[doc > first].assign(settled=True)[columns]

            rows = pd.concat([held, batch[doc == first]], ignore_index=True)
            held = None
            if len(rows):
                anchors = rows["anchor"].to_numpy()
                group = np.cumsum(changes(anchors)) - 1
                contents = np.bincount(group, weights=changes(anchors, rows["content"].to_numpy()))
                shared = (contents[group] > 1) | (anchors == opened)
                yield rows[shared].assign(settled=False)[columns]
                held = rows[~shared & (anchors == anchor[-1])]
                opened = anchor[-1] if opened == anchor[-1] or (shared & (anchors == anchor[-1])).any() else None
            elif opened != anchor[-1]:
                opened = None
        if held is not None:
            yield held.assign(settled=False)[columns]

    columns = ["anchor", *DOC, "start", "strings", "settled"]
    return listed.repartitionById(ranges, "range").drop("range").sortWithinPartitions("anchor", "content", "doc_id").mapInPandas(
        mark, "anchor bigint, doc_id bigint, digest bigint, start bigint, strings bigint, settled boolean"
    )


def group_equal(raw: np.ndarray, places: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Numbers of the places, equal only where group and the ``LENGTH`` bytes are equal.

    A multikey sort: each round sorts by the next eight bytes, and only places that
    are still equal to another one go on.  Places that end up alone get -1.
    """
    words = np.ndarray(len(raw) - 7, dtype=">u8", buffer=raw, strides=(1,))
    found, rest = np.full(len(places), -1, dtype=np.int64), np.arange(len(places))
    for shift in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        key = words[places[rest] + shift].astype(np.uint64)
        order = np.lexsort((key, group))
        key, group, rest = key[order], group[order], rest[order]
        group = np.cumsum(changes(key, group)) - 1
        tied = np.bincount(group, minlength=1)[group] > 1
        group, rest = group[tied], rest[tied]
    found[rest] = group
    return found


def compare_strings(rows: pd.DataFrame, edges: set[int]) -> pd.DataFrame:
    """Repeats among the strings of runs with equal anchors.

    Consecutive ones are one row.  For the anchors in ``edges``, the first document of
    each string follows with the ``string`` itself.
    """
    sizes = rows["strings"].to_numpy()
    row = np.repeat(np.arange(len(rows)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lengths = sizes + LENGTH - 1
    places = (np.cumsum(lengths) - lengths)[row] + within
    raw = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    doc, start = rows["doc_id"].to_numpy()[row], rows["start"].to_numpy()[row] + within

    same = group_equal(raw, places, rows["anchor"].to_numpy()[row])
    first, tied = doc.copy(), same >= 0
    if tied.any():
        least = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same[tied], doc[tied])
        first[tied] = least[same[tied]]
    later = np.flatnonzero(doc > first)
    heads = np.flatnonzero(changes(row[later], later - np.arange(len(later)))) if len(later) else later
    left = np.flatnonzero((doc == first) & np.isin(rows["anchor"], list(edges))[row])
    chosen = np.concatenate([later[heads], left])
    return pd.DataFrame(
        {
            "doc_id": doc[chosen],
            "digest": rows["digest"].to_numpy()[row[chosen]],
            "start": start[chosen],
            "strings": np.concatenate([np.diff(heads, append=len(later)), np.ones(len(left), dtype=np.int64)]),
            "string": [None] * len(heads) + [raw[p : p + LENGTH].tobytes() for p in places[left]],
        }
    )


def compare_runs(shared: DataFrame, ranges: int) -> DataFrame:
    """Repeats among the strings of runs that have their ``anchor`` in common."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, edges = None, set()
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            edges = edges or {rows["anchor"].iloc[0]}
            last = rows["anchor"] == rows["anchor"].iloc[-1]
            if last.sum() > BLOCK:
                # Too many to hold: the rest of this anchor is compared across parts.
                edges.add(rows["anchor"].iloc[-1])
                last &= False
            if not last.all():
                yield compare_strings(rows[~last], edges)
            held = rows[last]
        if held is not None and len(held):
            yield compare_strings(held, edges | {held["anchor"].iloc[-1]})

    found = shared.repartitionById(ranges, "range").drop("range").sortWithinPartitions("anchor").mapInPandas(
        compare, "doc_id bigint, digest bigint, start bigint, strings bigint, string binary"
    )
    # A string left open is there once per range at most, but for its first document.
    key = F.coalesce("string", F.encode(F.concat_ws(" ", *DOC, "start"), "UTF-8"))
    first = F.min("doc_id").over(Window.partitionBy(key))
    return found.withColumn("first", first).where("string IS NULL OR doc_id > first").select(*DOC, "start", "strings")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a string that also begins in an earlier document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the remaining bytes.  Strings are judged on the texts
    as they came.  A null text is empty; texts under ``LENGTH`` bytes are free of
    repeats.  Rows without a ``doc_id`` are left out; rows that repeat one don't count
    as earlier than each other.
    """

    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), F.encode(text, "UTF-8").alias("raw")
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = sample_splitters(texts, ranges)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The bytes of runs that may share strings."""
        for batch in batches:
            counts = [len(starts) for starts in batch["starts"]]
            columns = {name: np.concatenate(batch[name].to_list()) for name in ("anchors", "starts", "strings")}
            spans = [(raw, a, b) for raw, a, b in zip(batch["raw"], batch["starts"], batch["strings"])]
            content = np.concatenate([hash_content(*span) for span in spans])
            doc_id = np.repeat(batch["doc_id"].to_numpy(), counts)
            yield pd.DataFrame(
                {"range": deal(sort_key(columns["anchors"], content), splitters, doc_id, columns["starts"]), "anchor": columns["anchors"], "start": columns["starts"],
                 "strings": columns["strings"], "doc_id": doc_id, "digest": np.repeat(batch["digest"].to_numpy(), counts),
                 "bytes": [raw[i : i + n + LENGTH - 1] for raw, a, b in spans for i, n in zip(a.tolist(), b.tolist())]}
            )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, raw, starts, strings in zip(batch["doc_id"], batch["raw"], batch["starts"], batch["strings"]):
                edges = np.zeros(len(raw) + 1, dtype=np.int64)
                if starts is not None:
                    np.add.at(edges, starts.astype(np.int64), 1)
                    np.add.at(edges, (starts + strings).astype(np.int64) + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((key, len(raw), int(gone.sum()), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    stored = write_work_table(sort_runs(list_runs(texts, splitters), ranges), "sorted-runs")
    listed = F.collect_list(F.struct("anchor", "start", "strings")).alias("runs")
    opened = stored.where("NOT settled").groupBy(*DOC).agg(listed).select(
        *DOC, F.col("runs.anchor").alias("anchors"), F.col("runs.start").alias("starts"), F.col("runs.strings").alias("strings")
    )
    schema = "range int, anchor bigint, start bigint, strings bigint, doc_id bigint, digest bigint, bytes binary"
    shared = texts.join(opened, DOC).mapInPandas(extract, schema)
    compared = write_work_table(compare_runs(shared, ranges), "shared-strings")

    repeats = stored.where("settled").select(*DOC, "start", "strings").union(compared)
    spans = repeats.groupBy(*DOC).agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    spans = spans.select(*DOC, F.col("spans.start").alias("starts"), F.col("spans.strings").alias("strings"))
    return texts.join(spans, DOC, "left").mapInPandas(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats in all documents, with a digest of what stays of each."""
    cut = remove_repeats(read_documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
