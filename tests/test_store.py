"""Laws of the loaders, merge, layouts, exports, search store and JDBC extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.sources import export, search_store
from cartwheel.sources.tables import  read_user_searches


def test_csv_round_trip_keeps_odd_text(spark, out_dir):
    # Made-up documents with awkward text for the test.
    texts = ["a,b", 'say "hi"', "tab\there", "two\nlines", "café", "  padded  ", "", None]
    rows = [(f"u{i}", t, ["p"] * (i % 3), "2024-01-01T00:00:00", "Books") for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, schemas.USER_SEARCHES)
    back = export.export_searches_csv(raw, f"{out_dir}/csv")
    assert sorted(back.collect(), key=lambda r: r.user_id) == sorted(
        export.flattened_search_rows(raw).collect(), key=lambda r: r.user_id
    )


def test_search_store_append_is_additive(spark, small_dir, out_dir):
    raw = read_user_searches(spark, small_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    search_store.append_to_store(spark, first, "store_halves", f"{out_dir}/halves")
    halves = search_store.append_to_store(spark, second, "store_halves", f"{out_dir}/halves")
    whole = search_store.append_to_store(spark, raw, "store_whole", f"{out_dir}/whole")
    assert halves.exceptAll(whole).count() == 0 and whole.exceptAll(halves).count() == 0
    assert halves.where(F.col("day") != F.to_date("timestamp")).count() == 0


def test_search_export_reads_json_lines(spark, out_dir):
    from cartwheel.sources.tables import read_search_export

    # Made-up documents; the second has no click list field at all.
    path = f"{out_dir}/docs.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"user_id": "u1", "search_query": "jeans", "clicked_product_ids": ["p1", "p1"], '
                 '"timestamp": "2024-03-01T10:00:00.123456", "category": "Clothing"}\n')
        fh.write('{"user_id": "u2", "search_query": "café", "timestamp": "2024-03-02T10:00:00", '
                 '"category": "Food"}\n')
    rows = {r.user_id: r for r in read_search_export(spark, path, "json").collect()}
    assert rows["u1"].clicked_product_ids == ["p1", "p1"]
    assert rows["u2"].clicked_product_ids is None and rows["u2"].search_query == "café"


def test_feature_export_json_parses_back(spark, small_dir, out_dir):
    import json
    import math

    from cartwheel.plans import segmentation

    features = segmentation.user_feature_table(spark, small_dir)
    back = {r.user_id: r for r in export.export_user_features_csv(features, f"{out_dir}/f").collect()}
    for row in features.collect():
        got = back[row.user_id]
        assert json.loads(got.category_counts) == dict(row.category_counts or {})
        assert list(json.loads(got.category_counts)) == sorted(json.loads(got.category_counts))
        if row.embedding is None:
            assert got.embedding is None
        else:
            vec = json.loads(got.embedding)
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0) for a, b in zip(vec, row.embedding))
