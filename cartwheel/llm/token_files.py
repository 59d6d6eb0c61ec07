"""Token ids of a corpus as binary shards with constant-time access by key.

A store is a folder on a file system that all machines share:

``<shard>.ids``    the ids of its documents one after another, little-endian,
                   2 bytes each if the vocabulary fits and 4 bytes otherwise
``<shard>.index``  the documents' keys and places in that file, and a minimal
                   perfect hash over the keys with stored fingerprints
``shards``         a Parquet table with one row per shard and its range of keys

Documents lie in ascending key order across the shards.  Every write attempt
of a shard has files of its own, and only the rows that Spark commits to
``shards`` name the valid ones, so a lost executor or a repeated task leaves
no wrong data behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import default_tokenizer, read_documents
from cartwheel.llm.tokens import encode_whole, open_encoder
from cartwheel.session import new_work_dir

END_ID = 2
READ_BATCH_BYTES = 16 << 20


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys; another function for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after another."""
    counts = (ends - begins).clip(0)
    return np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)


@dataclass
class KeyIndex:
    """Minimal perfect hash from n distinct keys to n slots.

    Each key belongs to one of n buckets.  A bucket of several keys stores the
    multiplier that sends all of them to free slots; a bucket of one key
    stores the slot itself, as a negative number.  ``rows`` gives each slot's
    row; ``fingerprints`` tell keys that the index doesn't hold.
    """

    steps: np.ndarray
    rows: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Of repeated keys, the first row is indexed."""
        keys, rows = np.unique(keys, return_index=True)
        n = len(keys)
        steps, slot_of = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        if n:
            bucket = (_mixed(keys, 0) % np.uint64(n)).astype(np.int64)
            first, second = _mixed(keys, 1), _mixed(keys, 2)
            order = np.argsort(bucket, kind="stable")
            names, begins, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
            taken = np.zeros(n, dtype=bool)
            for k in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
                members = order[begins[k] : begins[k] + sizes[k]]
                a, b = [int(x) for x in first[members]], [int(x) for x in second[members]]
                step = 1
                while True:
                    slots = [((x + step * y) % (1 << 64) >> 11) % n for x, y in zip(a, b)]
                    if len(set(slots)) == len(slots) and not any(taken[s] for s in slots):
                        break
                    step += 1
                taken[slots] = True
                slot_of[members], steps[names[k]] = slots, step
            alone = sizes == 1
            free = np.flatnonzero(~taken)
            slot_of[order[begins[alone]]], steps[names[alone]] = free, -free - 1
        index = cls(steps, np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.uint32))
        index.rows[slot_of] = rows
        index.fingerprints[slot_of] = _mixed(keys, 3).astype(np.uint32)
        return index

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        n = len(self.steps)
        if not n or not len(keys):
            return np.full(len(keys), -1, dtype=np.int64)
        steps = self.steps[(_mixed(keys, 0) % np.uint64(n)).astype(np.int64)]
        with np.errstate(over="ignore"):
            moved = _mixed(keys, 1) + steps.clip(0).astype(np.uint64) * _mixed(keys, 2)
        moved = (moved >> np.uint64(11)) % np.uint64(n)
        slots = np.where(steps < 0, -steps - 1, moved.astype(np.int64))
        return np.where(self.fingerprints[slots] == _mixed(keys, 3).astype(np.uint32), self.rows[slots], -1)


class Shard:
    """One shard, opened for reading: its index in memory, its ids on disk."""

    def __init__(self, folder: str, name: str):
        self._files, root = fs.FileSystem.from_uri(folder)
        self._path = f"{root}/{name}"
        with self._files.open_input_stream(f"{self._path}.index") as file:
            raw = file.read()
        rows, nulls, indexed, self._width = (int(x) for x in np.frombuffer(raw, "<i8", 4))
        at = 32
        parts = []
        for kind, size in (("<i8", rows), ("<i8", rows + 1), ("<i8", indexed), ("<i8", indexed), ("<u4", indexed)):
            parts.append(np.frombuffer(raw, kind, size, at))
            at += parts[-1].nbytes
        self.keys, self.begins = parts[:2]
        self.nulls, self.index = nulls, KeyIndex(*parts[2:])

    @staticmethod
    def index_bytes(keys: np.ndarray, nulls: int, begins: np.ndarray, width: int) -> bytes:
        """The index file; the first ``nulls`` rows have no key."""
        index = KeyIndex.build(keys[nulls:])
        index.rows += nulls
        head = np.array([len(keys), nulls, len(index.steps), width])
        parts = ((head, "<i8"), (keys, "<i8"), (begins, "<i8"), (index.steps, "<i8"), (index.rows, "<i8"), (index.fingerprints, "<u4"))
        return b"".join(x.astype(kind).tobytes() for x, kind in parts)

    def ids_at(self, row: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.ids") as file:
            file.seek(int(self.begins[row]) * self._width)
            raw = file.read(int(self.begins[row + 1] - self.begins[row]) * self._width)
        return np.frombuffer(raw, f"<u{self._width}")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of a document, or None: one hash, one seek and one read."""
        row = int(self.index.find(np.array([key]))[0])
        return None if row < 0 else self.ids_at(row)

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """All rows of the given distinct keys, in order; equal keys lie side by side."""
        found = self.index.find(keys)
        # A fingerprint can match by chance; the stored key can't.
        found = np.sort(found[(found >= 0) & (self.keys[found] == keys)])
        return _ranges(found, np.searchsorted(self.keys[self.nulls :], self.keys[found], "right") + self.nulls)

    def read_rows(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Batches of ascending ``rows`` with their ids as 4-byte numbers; neighbours are read at once."""
        read, ids, held = [], [], 0
        with self._files.open_input_file(f"{self._path}.ids") as file:
            for run in np.split(rows, np.flatnonzero(np.diff(rows) != 1) + 1):
                while len(run):
                    sizes = (self.begins[run + 1] - self.begins[run[0]]) * self._width
                    part = run[: max(1, int(np.searchsorted(sizes, READ_BATCH_BYTES, "right")))]
                    file.seek(int(self.begins[part[0]]) * self._width)
                    raw = np.frombuffer(file.read(int(sizes[len(part) - 1])), f"<u{self._width}").astype("<u4")
                    ids += [x.tobytes() for x in np.split(raw, self.begins[part[1:]] - self.begins[part[0]])]
                    read.append(part)
                    held += raw.nbytes
                    if held >= READ_BATCH_BYTES:
                        yield np.concatenate(read), ids
                        read, ids, held = [], [], 0
                    run = run[len(part) :]
        if read:
            yield np.concatenate(read), ids


def _key_columns() -> list[Column]:
    """The key, and whether it is missing: among nulls pandas would round large keys."""
    key = F.col("doc_id").cast("long")
    return [F.coalesce(key, F.lit(0)).alias("doc_id"), key.isNull().alias("missing")]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id`` bigint, ``text``) into a store at ``folder``.

    Each document ends with ``end_id``; a null text is empty and holds that id
    alone.  Rows without a key come first and can't be looked up; of rows with
    equal keys, a shard's index finds the first.  Returns the shard table.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = open_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        keys, sizes, nulls = [], [], 0
        end = np.array([end_id], dtype=f"<u{width}").tobytes()
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                nulls += int(batch["missing"].sum())
                keys.append(batch["doc_id"].to_numpy(dtype=np.int64))
                for text in batch["text"]:
                    ids = encode_whole(encoder, text)
                    sizes.append(len(ids) + 1)
                    out.write(ids.astype(f"<u{width}").tobytes() + end)
        if not sizes:
            return
        begins = np.concatenate([[0], np.cumsum(sizes)])
        keys = np.concatenate(keys)
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(Shard.index_bytes(keys, nulls, begins, width))
        ends = [int(keys[nulls]), int(keys[-1])] if nulls < len(keys) else [None, None]
        row = [number, name, len(keys), int(begins[-1]), *ends]
        yield pd.DataFrame([row], columns=["shard", "name", "n_docs", "n_tokens", "first_key", "last_key"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie"))
    # Ties go by the text's hash, so that one key's rows can spread over shards.
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    schema = "shard int, name string, n_docs bigint, n_tokens bigint, first_key bigint, last_key bigint"
    ordered.select(*_key_columns(), "text").mapInPandas(write, schema).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/shards")


def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """The stored documents whose keys are in the column ``doc_id`` of ``keys``.

    A key leads to the shards whose range of keys holds it, and there through the
    index to its place.  Every row of a repeated key is found, and a null finds the
    rows without a key; unknown keys find nothing.  Asking twice gives one answer.
    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian 4-byte numbers).
    """
    spark = keys.sparkSession
    # One row per written file, so as few as there are write tasks.
    shards = spark.read.parquet(f"{folder}/shards").orderBy("shard").toPandas()
    names = shards["name"].to_numpy()
    before = np.concatenate([[0], np.cumsum(shards["n_tokens"].to_numpy(dtype=np.int64))])
    keyed = np.flatnonzero(shards["last_key"].notna())
    firsts, lasts = (shards[c].iloc[keyed].to_numpy(dtype=np.int64) for c in ("first_key", "last_key"))
    # Rows without a key come first, so they end in the first shard that has keys.
    unkeyed = np.arange(keyed[0] + 1 if len(keyed) else len(names))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            missing = batch["missing"].to_numpy(dtype=bool)
            wanted = batch["doc_id"].to_numpy(dtype=np.int64)[~missing]
            low, high = np.searchsorted(lasts, wanted, "left"), np.searchsorted(firsts, wanted, "right")
            yield pd.DataFrame({"shard": keyed[_ranges(low, high)], "doc_id": np.repeat(wanted, (high - low).clip(0)), "missing": False})
            if missing.any():
                yield pd.DataFrame({"shard": unkeyed, "doc_id": 0, "missing": True})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, shard = None, None
        for batch in batches:
            for at, group in batch.groupby("shard"):
                if at != number:
                    number, shard = at, Shard(folder, names[at])
                missing = group["missing"].to_numpy(dtype=bool)
                rows = shard.rows_of(group["doc_id"].to_numpy(dtype=np.int64)[~missing])
                if missing.any():
                    rows = np.concatenate([np.arange(shard.nulls), rows])
                for part, ids in shard.read_rows(rows):
                    key = pd.Series(shard.keys[part], dtype="Int64").mask(part < shard.nulls)
                    sizes = shard.begins[part + 1] - shard.begins[part]
                    yield pd.DataFrame({"doc_id": key, "start": before[at] + shard.begins[part], "n_tokens": sizes, "ids": ids})

    wanted = keys.select(*_key_columns()).distinct()
    placed = wanted.mapInPandas(locate, "shard int, doc_id bigint, missing boolean")
    # A shard's keys meet in one task, which opens it once.
    by_shard = placed.repartition(max(1, len(names)), "shard").sortWithinPartitions("shard", F.desc("missing"), "doc_id")
    return by_shard.mapInPandas(fetch, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def run_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, and look each one up in them."""
    folder = new_work_dir(spark, "token-files")
    docs = read_documents(spark, data_dir)
    write_token_files(docs, folder, tokenizer or default_tokenizer())
    return find_documents(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
