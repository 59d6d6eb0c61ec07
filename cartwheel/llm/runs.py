"""Finding stretches of text that repeat themselves, and collapsing them.

A run is a stretch of words with a smallest period: words that far apart are
equal, at least four times over, and no neighbouring word goes on so.  A document
whose text got stuck in a loop has one.

Runs are found by matching the text inside itself.  For each power of two the text
is cut into blocks of that many words, and each block is looked for in the blocks'
length before and after it.  Inside a run its occurrences are a progression whose
step is the run's period, so the nearest occurrence gives a candidate.  Every run
holds such a block, with the next occurrence on one of its sides.  A suffix array
lists the occurrences of a block side by side, and a wavelet tree over it finds the
nearest.  Candidates are then extended both ways as far as the period holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
# Documents are searched together up to this many words; a longer one alone.
BATCH_WORDS = 1 << 17


class SuffixArray:
    """Places in order of the words that follow them, by prefix doubling.

    ``ranks[k]`` names the ``2**k`` words from each place by the first position of
    equal ones in ``order``; one more entry, past the end, equals nothing.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        rank = np.full(n + 1, -1, dtype=np.int64)
        rank[self.order] = self._first_of_equal(codes[self.order], np.arange(n))
        self.ranks = [rank]
        width, open_slots = 1, np.arange(n)
        while True:
            # Only places that still share their words with another are sorted on.
            same = np.bincount(rank[:-1], minlength=n)[rank[self.order[open_slots]]] > 1
            open_slots = open_slots[same]
            if not len(open_slots):
                return
            places = self.order[open_slots]
            key = rank[places] * (n + 2) + rank[np.minimum(places + width, n)] + 1
            by_key = np.argsort(key, kind="stable")
            self.order[open_slots] = places[by_key]
            rank = rank.copy()
            rank[places[by_key]] = self._first_of_equal(key[by_key], open_slots)
            self.ranks.append(rank)
            width *= 2

    @staticmethod
    def _first_of_equal(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
        new = np.ones(len(values), dtype=bool)
        new[1:] = values[1:] != values[:-1]
        return slots[np.flatnonzero(new)[np.cumsum(new) - 1]]


class WaveletTree:
    """Order statistics of any range of a list of whole numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            high = values >> bit & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~high)]))
            values = np.concatenate([values[~high], values[high]])

    def smaller(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range lie below its limit."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b, up = zeros[low], zeros[high], limit >> bit & 1 == 1
            found += np.where(up, b - a, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of each range with ``n`` smaller ones."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[low], zeros[high]
            up = n >= b - a
            n, value = np.where(up, n - (b - a), n), value | np.where(up, 1 << bit, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return value


def extend(ranks: list[np.ndarray], place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one place of the stretch around ``place`` that keeps the period."""
    start, end = place.copy(), place.copy()
    for k, rank in reversed(list(enumerate(ranks))):
        end += np.where(rank[end] == rank[end + period], 1 << k, 0)
        before = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (rank[before] == rank[before + period])
        start = np.where(same, before, start)
    return start, end + period


def find_runs(codes: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, a row each, by start and period."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    if len(codes) >= MIN_WORDS:
        suffixes = SuffixArray(codes)
        tree = WaveletTree(suffixes.order)
        # The last ranks are all different: no block of that length occurs twice.
        for k, rank in enumerate(suffixes.ranks[1:-1], start=1):
            size = 1 << k
            blocks = np.arange(0, len(codes), size)
            copies = np.bincount(rank[:-1], minlength=len(codes))
            blocks = blocks[copies[rank[blocks]] > 1]
            low = rank[blocks]
            high = low + copies[low]
            at = tree.smaller(low, high, blocks)
            for step in (1, -1):
                there = (at + step >= 0) & (at + step < high - low)
                place = blocks[there]
                period = np.abs(tree.nth(low[there], high[there], at[there] + step) - place)
                # Shorter periods show in shorter blocks, but for those of one word.
                near = (period <= size) & ((2 * period > size) | (k == 1))
                place, period = place[near], period[near]
                start, end = extend(suffixes.ranks, place, period)
                runs = np.stack([start, end - start, period], axis=1)
                found.append(runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` and the ``collapsed`` text of each row.

    Words are parted by ASCII white space and compared exactly; ``start`` and
    ``length`` count them from 0.  A null text has no words.  Rows that repeat a
    ``doc_id``, or have none, are searched like any other.
    """

    def search(texts: list[list[bytes]]) -> list[tuple[np.ndarray, bytes]]:
        # Words get other numbers in each document, so no match leaves its document.
        numbers, codes = count(), []
        for words in texts:
            known = defaultdict(numbers.__next__)
            codes.extend(map(known.__getitem__, words))
        ends = np.cumsum([len(words) for words in texts])
        runs = find_runs(np.array(codes, dtype=np.int64))
        parts = np.split(runs, np.searchsorted(runs[:, 0], ends[:-1]))
        shifted = (part - [end - len(words), 0, 0] for part, end, words in zip(parts, ends, texts))
        return [(part, collapse(words, part) if len(part) else b" ".join(words)) for part, words in zip(shifted, texts)]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch.pop("text"):
                waiting.append((text or "").encode("utf-8").split())
                size += len(waiting[-1])
                if size >= BATCH_WORDS:
                    found += search(waiting)
                    waiting, size = [], 0
            found += search(waiting) if waiting else []
            names = ("start", "length", "period")
            batch["runs"] = [[dict(zip(names, run)) for run in runs.tolist()] for runs, _ in found]
            batch["collapsed"] = [text.decode("utf-8") for _, text in found]
            yield batch

    run = "struct<start: bigint, length: bigint, period: bigint>"
    schema = f"doc_id bigint, runs array<{run}>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(searched, schema)


def run_digest(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of its runs, the run with the most repeats, and
    digests of all runs and of the collapsed text.

    Ties go to the first run, then to the shorter period.  Without a run the four
    columns about it are null.
    """
    # Exact as a double for texts of up to 90 million words.
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r.alias("run"))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    found = periodic_runs(docs).withColumn("top", F.array_max(F.transform("runs", rank))["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
