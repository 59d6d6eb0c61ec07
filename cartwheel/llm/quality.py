"""Quality rules for documents: fixed limits and a learned decision list.

Every text is measured with built-in functions in one pass over its row.  The
decision list is learned from labelled documents by sequential covering: grow
a conjunction of thresholds that singles out low-quality documents, prune it
on rows held out from the growing, keep it while it is precise enough, remove
what it covers and go on.  The result reads as text and runs as one ordered
``CASE`` expression.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_documents
from cartwheel.llm.words import WHITE_SPACE, let, shingle_hashes, words_of
from cartwheel.sources.tables import table_path

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Labelled documents that the list is learned from, at most.
SAMPLE_ROWS = 20_000
CUTS_PER_FEATURE = 24
MIN_PRECISION = 0.95
MIN_COVERED = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered_words(grams: Column) -> Column:
    """Words inside the windows whose hash occurs more than once in ``grams``."""

    def covered(starts: Column) -> Column:
        steps = F.zip_with(
            F.slice(starts, 2, F.size(starts) - 1),
            F.slice(starts, 1, F.size(starts) - 1),
            lambda later, earlier: F.least(later - earlier, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(steps, F.lit(WINDOW_WORDS), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["gram"] == F.get(ordered, other)["gram"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    by_gram = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    has_repeats = F.size(F.array_distinct(grams)) < F.size(grams)
    return F.when(has_repeats, let(by_gram, repeated)).otherwise(0)


def _word_counts(words: Column) -> Column:
    """Counts over an array of words, as a struct."""
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        let(shingle_hashes(words, WINDOW_WORDS), _covered_words).alias("n_repeat_words"),
    )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each input row as ``row`` beside its text's counts.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words inside windows of five that occur more than once.
    All are 0 for a null or empty text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counted = docs.select(
        F.struct("*").alias("row"),
        let(words_of(text), _word_counts).alias("in_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    ).select("row", "in_words.*", "n_symbols", "n_dup_lines")
    return counted.select("row", *(F.col(c).cast("long").alias(c) for c in COUNTS))


def base_failed() -> Column:
    """Too short, or too much of it repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


# What the learned conditions compare, as SQL over the counts.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, comparison, threshold); it marks low quality."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, row: dict[str, float]) -> bool:
        return all(COMPARISONS[how](row[name], limit) for name, how, limit in self.conditions)

    def expression(self) -> Column:
        parts = (COMPARISONS[how](F.expr(FEATURES[name]).cast("double"), F.lit(limit)) for name, how, limit in self.conditions)
        return reduce(operator.and_, parts)

    def __str__(self) -> str:
        return " and ".join(f"{name} {how} {limit:g}" for name, how, limit in self.conditions)


def _covered(rule: Rule, rows: list[dict[str, float]]) -> tuple[int, int]:
    """How many low-quality rows the rule covers, and how many rows in all."""
    low = [r["low"] for r in rows if rule.covers(r)]
    return int(sum(low)), len(low)


def _grow(rows: list[dict[str, float]]) -> Rule:
    """Add the condition that gains most until the rule covers no good row."""
    rule, covered = Rule(()), rows
    while any(not r["low"] for r in covered):
        best, gain = None, 0.0
        before = sum(r["low"] for r in covered) / len(covered)
        for name in FEATURES:
            ordered = sorted((r[name], r["low"]) for r in covered)
            total, low = len(ordered), sum(x for _, x in ordered)
            step, below = max(1, total // CUTS_PER_FEATURE), 0
            cuts = set(range(step, total, step))
            for i, (value, is_low) in enumerate(ordered[:-1], 1):
                below += is_low
                # Cut at steps, and wherever the label changes between two values.
                if value == ordered[i][0] or not (i in cuts or is_low != ordered[i][1]):
                    continue
                for how, hits, size in (("<=", below, i), (">", low - below, total - i)):
                    score = hits * (hits / size - before)
                    if score > gain:
                        best, gain = (name, how, (value + ordered[i][0]) / 2), score
        if best is None:
            break
        rule = Rule((*rule.conditions, best))
        covered = [r for r in covered if rule.covers(r)]
    return rule


def _prune(rule: Rule, rows: list[dict[str, float]]) -> Rule:
    """Drop final conditions as long as precision on held-out rows doesn't fall."""

    def precision(option: Rule) -> float:
        low, size = _covered(option, rows)
        return (low + 1) / (size + 2)

    options = [Rule(rule.conditions[:k]) for k in range(len(rule.conditions), 0, -1)]
    return max(options, key=lambda r: (precision(r), -len(r.conditions)), default=rule)


def learn_rules(rows: list[dict[str, float]]) -> list[Rule]:
    """An ordered decision list for ``low``; what no rule covers is kept.

    Every third row is held out for pruning and for the decision whether a
    rule is precise enough.  Without low or without good rows the list is empty.
    """
    rules: list[Rule] = []
    growing, held_out = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    while any(r["low"] for r in growing):
        rule = _prune(_grow(growing), held_out)
        low, size = _covered(rule, held_out)
        if not rule.conditions or low < MIN_COVERED or low < MIN_PRECISION * size:
            break
        rules.append(rule)
        growing, held_out = ([r for r in part if not rule.covers(r)] for part in (growing, held_out))
    return rules


def labelled_rows(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> list[dict[str, float]]:
    """Features and label of at most ``limit`` labelled documents.

    They are the same ones on every run, spread evenly by a hash of the id.
    Rows without a label are left out.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    low = (F.col("row.quality") == 0).cast("int").alias("low")
    found = measure(texts).select("row.doc_id", low, *features).collect()
    return [r.asDict() for r in sorted(found)]


def verdict(rules: list[Rule]) -> Column:
    """Whether a measured document is kept: the first rule that fits decides."""
    case = F.when(base_failed(), False)
    for rule in rules:
        case = case.when(rule.expression(), False)
    return case.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, its counts, ``base_failed`` and ``kept``.

    Repeated rows are judged alike, and a null text fails as an empty one.
    """
    rules = learn_rules(labelled_rows(docs, labels))
    return measure(docs).select("row", *COUNTS, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for all documents, learned from the ``labels`` table."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge(docs, labels).select("row.doc_id", *COUNTS, "base_failed", "kept")
