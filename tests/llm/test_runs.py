"""Runs against every start and period of small made-up texts."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from cartwheel.llm import runs


def plain_runs(words):
    """Try every period from the shortest and every maximal stretch that keeps it."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, period))
            if end - start >= max(6, 4 * period) and not smaller:
                found[start, period] = (start, end - start, period)
            start = max(start + 1, end - period + 1)
    return [found[key] for key in sorted(found)]


def made_texts():
    """Random words from small vocabularies, with loops inside loops."""
    draw = np.random.default_rng(11)
    texts = []
    for size in (1, 2, 3, 5, 40):
        for n in (0, 1, 5, 6, 7, 30, 90):
            words = [f"w{i}" for i in draw.integers(0, size, n)]
            if n >= 30:
                at, period = int(draw.integers(0, n // 2)), int(draw.integers(1, 7))
                words[at:] = [words[at + i % period] for i in range(n - at)]
            texts.append(words)
    inner = ["a"] * 7 + ["b"]
    return [*texts, inner * 5, ["x", *inner * 4, "y"], ["é", "e"] * 50]


def test_every_run_is_found():
    for words in made_texts():
        codes = np.array([sorted(set(words)).index(w) for w in words], dtype=np.int64)
        assert [tuple(r) for r in runs.find_runs(codes).tolist()] == plain_runs(words)


@pytest.mark.parametrize("batch_words", [1, 100, 1 << 17])
def test_digests_equal_plain_ones(spark, monkeypatch, batch_words):
    monkeypatch.setattr(runs, "BATCH_WORDS", batch_words)
    rows = [(i, " \t".join(words), "clash") for i, words in enumerate(made_texts())] + [(900, None, ""), (901, "", ""), (901, " \n", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = runs.run_digest(docs).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    for row, (_, text, _) in zip(found, rows):
        words = (text or "").split()
        expected = plain_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in expected)
        top = max(expected, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(expected), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if expected else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert runs.run_digest(docs.where("doc_id < 0")).isEmpty()
