"""Removed passages against a plain scan over small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm import repeats


def plain_removal(texts):
    """Texts by id, each cut by what began in a smaller id."""
    found, seen = {}, set()
    for key in sorted({key for key, _ in texts}):
        own = [(text or "").encode() for k, text in texts if k == key]
        found[key] = []
        for raw in own:
            strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
            gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
            kept = bytes(b for i, b in enumerate(raw) if i not in gone)
            found[key].append((len(raw), len(gone), sum(j - 1 not in gone for j in gone), kept))
        seen |= {raw[i : i + 50] for raw in own for i in range(len(raw) - 49)}
        found[key].sort()
    return found


def made_texts():
    """Random words with shared passages of 40 to 400 bytes, near copies and loops."""
    draw = np.random.default_rng(8)
    word = lambda: "".join(draw.choice(list("abcdeé"), draw.integers(1, 8)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 10, 11, 12, 13, 40, 80)]
    base = [word() for _ in range(150)]
    texts = [(900, None), (901, ""), (902, "short"), (903, "x" * 49), (904, "x" * 50), (905, "x" * 51), (906, "ab" * 300), (907, "ba" * 40)]
    for key in range(70):
        parts = [" ".join(word() for _ in range(draw.integers(0, 30))) for _ in range(3)]
        parts.insert(1, passages[draw.integers(len(passages))])
        parts.insert(3, passages[0 if key % 3 else draw.integers(len(passages))])
        texts.append((int(draw.integers(0, 800)), " ".join(parts)))
        copy = list(base)
        copy[draw.integers(150)] = word()
        texts.append((1000 + key, " ".join(copy)))
    return [*texts, (2000, " ".join(base)), (2001, " ".join(base)), (2001, " ".join(base))]


@pytest.mark.parametrize(("ranges", "block"), [("8", 20_000), ("40", 20)])
def test_what_is_left_equals_a_plain_scan(spark, monkeypatch, ranges, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts = made_texts()
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in texts], "doc_id int, text string, digest string, start int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        rows = repeats.remove_repeats(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)))
    assert {key: sorted(values) for key, values in found.items()} == plain_removal(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([(None, "x" * 80)], "doc_id bigint, text string")
    assert repeats.remove_repeats(docs).isEmpty()
