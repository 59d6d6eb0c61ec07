"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  Its
result is written as Parquet and read again as the next stage's ``docs``, so a
lost executor repeats one stage at most.  All but the last return the columns
of ``documents``.

Null and empty texts have too few words and go in the first stage; of repeated rows
one stays.  Without documents every stage returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import find_leaks
from cartwheel.llm.near_duplicates import near_duplicates
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.quality import judge
from cartwheel.llm.secrets import find_secrets, redact
from cartwheel.llm.tables import default_tokenizer, read_documents
from cartwheel.session import ensure_checkpoint_dir, new_work_dir, remove_work_dir, scratch_folders
from cartwheel.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed limits and the learned rules."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge(docs, labels).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group; of repeated rows, one."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    ensure_checkpoint_dir(spark)
    leaks = find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret inside the texts; no document is dropped."""
    found = F.size("spans") > 0
    cleaned = find_secrets(docs).withColumn("clean", F.when(found, redact(F.col("row.text"), F.col("spans"))))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    old = lambda c: F.col(f"row.`{c}`")
    return cleaned.select(*(F.coalesce(changed[c], old(c)).alias(c) if c in changed else old(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in training sequences of equal length."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; only the last result is kept."""
    docs, before = read_documents(spark, data_dir), None
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        with scratch_folders(spark):
            stage(spark, docs, data_dir).write.parquet(folder)
        if before:
            remove_work_dir(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
