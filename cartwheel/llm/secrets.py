"""Finding credentials in texts with a trigram index.

Each rule is a regular expression.  From it follows a Boolean query over
trigrams: a text can match only if, for every mandatory part of the pattern,
it holds the outer trigrams of one of the part's spellings.  Posting lists of these
trigrams are intersected to find the candidate documents of each rule, and
only those are searched with the expression itself.  Rules without a mandatory
trigram search every text.

The index is over lower-cased text, so it serves rules in either case.  It may
name too many candidates, never too few.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_documents
from cartwheel.llm.words import let

SPAN = "array<struct<start:int,rank:int,end:int>>"
# Spellings followed in parallel while a pattern is read.
MAX_SPELLINGS = 64
# Matches whose places are summed up together; texts may hold any number of them.
BLOCK = 1000
REDACTED = "[secret]"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


BASE_RULES = [
    SecretRule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        min_chars=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=18),
    # Whole runs of hex digits; shorter runs don't match.
    SecretRule("hex", r"[0-9a-f]{16,}"),
]
# A private key: the BEGIN line, header fields, base64 lines and the END line, if
# there is one.  Lines may be quoted, indented, marked up or joined by an escaped
# line break.  All lines but the last, and a checksum after it, are long, so prose between or after quoted
# marker lines stays.  Possessive repeats keep long keys from filling the stack.
KEY_LABEL = r"(?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"
KEY_GAP = r"(?:\\[nrt]|<[^<>]{1,20}>|[^A-Za-z0-9/]){0,80}+"
KEY_END = rf"(?:\\[nrt]|<[^<>]{{1,20}}>|[^A-Za-z0-9-]){{0,80}}+-{{5,6}}END {KEY_LABEL}"
LAST_LINE = r"[A-Za-z0-9+/]{1,19}+={0,2}+"
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LABEL}(?:{KEY_END}"
    rf"|(?:{KEY_GAP}[A-Za-z][A-Za-z-]{{2,30}}: [^\r\n\\]{{0,200}}+){{0,9}}+"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]{{20,}}+={{0,2}}+)++"
    rf"(?:(?:{KEY_GAP}{LAST_LINE}){{0,2}}{KEY_END}"
    rf"|(?:\r?\n|\\n|\x20)[^A-Za-z0-9/\r\n]{{0,20}}+{LAST_LINE}(?=[^A-Za-z0-9\x20]|$))?)?"
)
# Published formats of further credentials.
TOKEN_RULES = [
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("github_fine_grained", r"github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    # The password of an address like scheme://user:password@host.
    SecretRule("address", r"://[^\s:/@]{1,80}:([^\s:/@]{3,200})@", group=1),
]
RULES = BASE_RULES + TOKEN_RULES

# A part of a pattern: any one of these trigram sets must be in the text.
Clause = frozenset[frozenset[str]]


def _spellings(item, limit: int) -> list[str] | None:
    """All strings that a parsed pattern item stands for, or None if too many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return [chr(value).lower()]
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind == "SUBPATTERN":
        return _sequences(value[-1], limit)
    if kind == "BRANCH":
        options = [_sequences(option, limit) for option in value[1]]
        return None if None in options else sorted({s for option in options for s in option})
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequences(value[2], limit)
        return None if inner is None else sorted({"", *inner})
    return None


def _sequences(items, limit: int) -> list[str] | None:
    found = [""]
    for item in items:
        options = _spellings(item, limit)
        if options is None or len(found) * len(options) > limit:
            return None
        found = [a + b for a in found for b in options]
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses that every text with a match of ``pattern`` fulfils."""
    clauses, open_parts = [], [""]

    def close() -> None:
        # The outermost trigrams of a spelling select nearly as well as all of them.
        sets = {frozenset({s[:3], s[-3:]} if len(s) > 2 else {}) for s in open_parts}
        if frozenset() not in sets:
            clauses.append(frozenset(s for s in sets if not any(other < s for other in sets)))

    # The parser behind re.compile; it has no public name.
    for item in re._parser.parse(pattern):
        options = _spellings(item, MAX_SPELLINGS)
        if options is None or len(open_parts) * len(options) > MAX_SPELLINGS:
            close()
            open_parts = options or [""]
        else:
            open_parts = [a + b for a in open_parts for b in options]
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The documents that hold each trigram: ``trigram``, ``doc_id``."""
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(text.contains(t), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``doc_id`` and the kinds of the rules whose trigram query it fulfils."""
    spark, terms, n_clauses = docs.sparkSession, [], []
    for rule in rules:
        clauses = trigram_query(rule.pattern)
        n_clauses.append((rule.kind, len(clauses)))
        for c, clause in enumerate(clauses):
            for s, spelling in enumerate(sorted(map(sorted, clause))):
                terms += [(t, rule.kind, c, s, len(spelling)) for t in spelling]
    # One row per trigram of a rule: bounded by the rules, not by the data.
    terms_table = F.broadcast(spark.createDataFrame(terms, "trigram string, kind string, clause int, spelling int, size int"))
    clause_table = F.broadcast(spark.createDataFrame(n_clauses, "kind string, clauses int"))
    postings = trigram_postings(docs, sorted({t[0] for t in terms})).repartition("doc_id")
    spellings = (
        postings.join(terms_table, "trigram")
        .groupBy("doc_id", "kind", "clause", "spelling", "size")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = size")
    )
    fulfilled = spellings.groupBy("doc_id", "kind").agg(F.count_distinct("clause").alias("held"))
    matching = fulfilled.join(clause_table, "kind").where("held = clauses")
    return matching.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Places of a rule's matches in code points, leftmost first, end exclusive."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    sizes = F.transform(
        parts,
        lambda p: F.struct(
            F.length(p["gap"]).alias("gap"),
            F.coalesce(F.length(p["match"]), F.lit(0)).alias("match"),
            F.coalesce(F.length(p["value"]), F.lit(0)).alias("value"),
        ),
    )

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + p["match"]).alias("end"))
        kept = F.when(p["value"] >= rule.min_chars, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct((start + p["match"]).alias("at"), F.concat(done["spans"], kept).alias("spans"))

    def append(done: Column, block: Column) -> Column:
        moved = F.transform(
            block["spans"],
            lambda s: F.struct(
                (s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + done["at"]).alias("end")
            ),
        )
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    def summed(all_sizes: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
        starts = F.sequence(F.lit(1), F.size(all_sizes), F.lit(BLOCK))
        blocks = F.transform(starts, lambda i: F.aggregate(F.slice(all_sizes, i, BLOCK), begin, add))
        return F.flatten(F.aggregate(blocks, first, append)["blocks"])

    return F.when(text.rlike(rule.pattern), let(sizes, summed)).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """Each row of ``docs`` as ``row``, and its ``spans`` for every rule.

    Spans are (start, rank of the rule, end), ordered by start and then rank.
    Rules are searched one by one, so spans of different kinds may overlap.  A
    null text counts as empty.  Rows that share a ``doc_id`` share candidates,
    but each is searched in its own text.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(texts, indexed).select(F.col("doc_id").alias("candidate_id"), "kinds")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    joined = rows.join(found, F.col("key").eqNullSafe(F.col("candidate_id")), "left")
    nothing = F.array().cast(SPAN)
    spans = []
    for rank, rule in enumerate(rules):
        here = find_spans(F.col("text"), rule, rank)
        spans.append(here if rule not in indexed else F.when(F.array_contains("kinds", rule.kind), here).otherwise(nothing))
    return joined.select("row", F.sort_array(F.concat(*spans)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced."""

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        parts = F.when(
            span["start"] >= done["end"], F.concat(done["parts"], F.array(between, F.lit(REDACTED)))
        ).otherwise(done["parts"])
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), parts.alias("parts"))

    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, add, finish)).otherwise(text)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts per basic kind, and where they are."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs).select("row.doc_id", "spans")
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{rule.kind}")
        for rank, rule in enumerate(BASE_RULES)
    ]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
