"""Fingerprint groups against all pairs of small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from cartwheel.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The least key that links of at most three bits lead to, by repeated passes over all pairs."""
    group = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(spark):
    # Made up: a long text with one word changed at a time, copies, and odd texts.
    base = [f"W{i * 7919 % 1000}" for i in range(900)]
    texts = [" ".join(base), " \t".join(base), None, "", " \n ", "one", "One", "two words", "É é", " ".join(base[:300]) * 40]
    texts += [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(10, 900, 25)]
    rows = [(50 - i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id string")
    prints = {key: plain_fingerprint(text) for key, text, _ in rows}
    groups = plain_groups(prints)
    assert len(set(groups.values())) < len(set(prints.values())) < len(rows)
    found = fingerprints.fingerprint_groups(docs.union(docs.where("doc_id = 50"))).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        assert (row.fingerprint % 2**64, row.component_id) == (prints[row.doc_id], groups[row.doc_id])
    assert fingerprints.fingerprint_groups(docs.where("doc_id < 0")).isEmpty()


def test_rows_without_an_id_keep_their_place(spark):
    docs = spark.createDataFrame([(None, "some text"), (4, "some text"), (None, "nobody else has these words")], "doc_id int, text string")
    found = fingerprints.fingerprint_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4)]


@pytest.mark.parametrize("tile", [40, 1 << 14])
def test_no_link_is_lost_between_tiles(spark, monkeypatch, tile):
    # Random fingerprints, each with neighbours at 1 to 4 bits.
    monkeypatch.setattr(fingerprints, "TILE", tile)
    draw = np.random.default_rng(3)
    values = draw.integers(-(2**63), 2**63 - 1, 120)
    for flips in (1, 2, 3, 4):
        masks = [np.bitwise_or.reduce(np.int64(1) << draw.choice(63, flips, replace=False)) for _ in range(120)]
        values = np.concatenate([values, values[:120] ^ np.array(masks)])
    values = np.unique(values)
    prints = {int(v): int(v) % 2**64 for v in values}
    edges = fingerprints.link_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint bigint"))
    found = {r.id: r.component for r in fingerprints.components(edges).collect()}
    assert {v: found.get(v, v) for v in prints} == plain_groups(prints)
