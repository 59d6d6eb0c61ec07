"""Mending the order of roles in damaged conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Every turn is kept, given another role or deleted, and empty turns
may be inserted; the cheapest edits that end in a sound conversation are wanted, of
several the ones whose letters sort first.  Letters are ``D``, ``I``, ``K``, ``R``.

That is a shortest path through four states, found backwards: a vector holds the
cost of mending the rest from each state.  A conversation may be longer than one
task should read, so it is cut into chunks of turns.  All chunks start at once, from
a vector that is only guessed.  Further passes run them again from the vectors that
other chunks ended with, until no pass gives a vector that isn't known, up to a
constant.  Most runs soon differ from an earlier one by a constant only and stop
there.  The vectors are then stitched together from the last chunk to the first, and
drive the choice of edits from the first to the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir, new_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
# A chunk has at most 2 to this power turns.
CHUNK_BITS = 12
# Copies of one turn made by one row at a time.
COPIES = 1000

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# States: nothing yet, after a system, a user and an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "?sua"
KEPT = {(NOTHING, SYSTEM): SYSTEM, (NOTHING, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
# The one role that a new turn, or one with a new role, can have.
NEXT = (USER, USER, ASSISTANT, USER)
# A turn is coded by its role's initial, and whether it must go or is cut short.
MUST_GO, CUT_SHORT = 4, 8


def pack(costs: list[int]) -> int:
    """A vector of small costs as one number."""
    return sum(cost << 8 * state for state, cost in enumerate(costs))


def unpack(vector: int) -> list[int]:
    return [vector >> 8 * state & 255 for state in range(4)]


# Behind the last turn, an open pair has to be closed.
FINAL = pack([0, 2 * INSERT, INSERT, 0])


def edits(state: int, code: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: a letter, its cost and the state it leads to."""
    found = [("D", DELETE, state)]
    if not code & MUST_GO:
        extra = TRUNCATED if code & CUT_SHORT else 0
        if (state, code & 3) in KEPT:
            found.append(("K", KEEP + extra, KEPT[state, code & 3]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


def _before(after: int, code: int) -> list[int]:
    later = unpack(after)
    direct = [min(cost + later[to] for _, cost, to in edits(state, code)) for state in range(4)]
    # Two inserted turns are the most that can pay.
    once = [min(direct[state], INSERT + direct[NEXT[state]]) for state in range(4)]
    return [min(direct[state], INSERT + once[NEXT[state]]) for state in range(4)]


@cache
def step_back(after: int, code: int) -> tuple[int, int]:
    """The vector before a turn, less its least cost, and that cost."""
    costs = _before(after, code)
    return pack([cost - min(costs) for cost in costs]), min(costs)


@cache
def choose(state: int, code: int, after: int) -> tuple[str, int]:
    """The first letters in order that mend the rest at least cost, and the next state.

    Roles of new turns are given as capitals, new roles of old turns in lower case;
    a kept turn is ``k`` and a deleted one ``d``.
    """
    later, costs, plan = unpack(after), _before(after, code), ""
    while True:
        best = [(letter, to) for letter, cost, to in edits(state, code) if cost + later[to] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            best.append(("I", NEXT[state]))
        letter, to = min(best)
        role = INITIALS[to]
        plan += {"D": "d", "K": "k", "R": role, "I": role.upper()}[letter]
        state = to
        if letter != "I":
            return plan, state


def path_back(codes: list[int], after: int) -> list[int]:
    """The vectors before each turn and behind the last."""
    path = [after]
    for code in reversed(codes):
        path.append(step_back(path[-1], code)[0])
    return path[::-1]


def run_back(codes: list[int], starts: list[int]) -> list[int]:
    """The vector before the first turn, for each vector behind the last."""
    known, found = path_back(codes, starts[0]), []
    for vector in starts:
        for place in range(len(codes), 0, -1):
            if vector == known[place]:
                vector = known[0]
                break
            vector = step_back(vector, codes[place - 1])[0]
        found.append(vector)
    return found


def trace(codes: list[int], after: int, state: int) -> tuple[list[str], int]:
    """The plan of each turn and the state behind the last."""
    path, plans = path_back(codes, after), []
    for code, later in zip(codes, path[1:]):
        plan, state = choose(state, code, later)
        plans.append(plan)
    return plans, state


def order_turns(turns: DataFrame) -> DataFrame:
    """Turns in order by ``place``, with their first ``fault`` and their ``code``."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    number = lambda c: F.col(c).cast("long").alias(c)
    # Repeated rows are one until they are dealt, and may be very many.
    rows = turns.select(number("conv_id"), number("turn"), empty("role"), empty("text")).groupBy("conv_id", "turn", "role", "text").count()
    rows = rows.withColumn("at", F.struct(F.col("turn").isNotNull(), "turn")).withColumn("same", F.sha2("text", 256))
    firsts = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("same").alias("s")).agg(F.min("at").alias("first_at"))
    matched = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("same") == F.col("s"))
    copies = (
        rows.join(firsts, matched)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(count - 1) div {COPIES}"))))
        .withColumn("copy", F.explode(F.sequence(F.col("block") * COPIES, F.least(F.col("count"), (F.col("block") + 1) * COPIES) - 1)))
    )
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", "blank")
        .when((F.col("copy") > 0) | (F.col("at") > F.col("first_at")), "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.when(F.col("role") == "", 0).otherwise(F.position(F.left("role", F.lit(1)), F.lit(INITIALS[1:])))
    flag = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", CUT_SHORT).otherwise(0)
    keys = ["conv_id", "turn", "role", "text", "copy"]
    return (
        copies.withColumn("fault", fault)
        .select(*keys, "fault", (initial + flag).alias("code"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text", "fault", "code")
    )


def settle_chunks(chunks: DataFrame) -> DataFrame:
    """``conv_id``, ``chunk``, the vector ``after`` it and the ``state`` before it.

    ``chunks`` are those of conversations that have several.  Of each conversation
    only a short row per chunk meets in one task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["ends"] = [run_back(codes.tolist(), starts.tolist()) for codes, starts in zip(batch.pop("codes"), batch["starts"])]
            yield batch

    starts = chunks.groupBy("conv_id").agg(F.array(F.lit(FINAL).cast("long")).alias("starts")).checkpoint()
    while True:
        runs = chunks.join(starts.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c"))).select("conv_id", "chunk", "codes", "starts")
        runs = runs.mapInPandas(run, "conv_id bigint, chunk bigint, starts array<bigint>, ends array<bigint>").checkpoint()
        met = runs.select("conv_id", "starts", F.explode("ends").alias("end")).groupBy("conv_id", "starts").agg(F.collect_set("end").alias("ends"))
        grown = met.select("conv_id", F.array_union("starts", "ends").alias("starts"), F.size(F.array_except("ends", "starts")).alias("new")).checkpoint()
        if grown.where("new > 0").isEmpty():
            break
        starts = grown.drop("new")

    def stitch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """From the last chunk of each conversation to its first."""
        vector = FINAL
        for batch in batches:
            after = []
            for last, known, ends in zip(batch["last"], batch["starts"], batch["ends"]):
                after.append(FINAL if last else vector)
                vector = dict(zip(known.tolist(), ends.tolist()))[after[-1]]
            yield batch[["conv_id", "chunk"]].assign(after=after)

    def leave(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["states"] = [[trace(codes.tolist(), after, state)[1] for state in range(4)] for codes, after in zip(batch.pop("codes"), batch["after"])]
            yield batch

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """From the first chunk of each conversation to its last."""
        state = NOTHING
        for batch in batches:
            before = []
            for first, states in zip(batch["first"], batch["states"]):
                before.append(NOTHING if first else state)
                state = states[before[-1]]
            yield batch[["conv_id", "chunk", "after"]].assign(state=before)

    key, kind = ["conv_id", "chunk"], "conv_id bigint, chunk bigint, after bigint"
    ends = chunks.select("chunk", "conv_id", "first", "last")
    joined = lambda a, b: a.join(b.withColumnsRenamed({"conv_id": "c", "chunk": "n"}), (F.col("chunk") == F.col("n")) & F.col("conv_id").eqNullSafe(F.col("c")))
    lasts = joined(runs, ends).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk"))
    after = lasts.select(*key, "last", "starts", "ends").mapInPandas(stitch, kind)
    left = joined(after, chunks.select(*key, "first", "codes")).select(*key, "after", "first", "codes")
    left = left.mapInPandas(leave, f"{kind}, first boolean, states array<bigint>")
    return left.repartition("conv_id").sortWithinPartitions(*key).mapInPandas(enter, f"{kind}, state bigint").checkpoint()


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair: for each turn of ``conv_id``, ``turn``, ``role``, ``text``, in
    order of ``place``, its ``fault``, ``code`` and ``plan``.

    Turns are taken by number, those without one first; equal numbers by role, then
    text.  Faults are ``blank``, ``duplicate`` (role and text came earlier) and
    ``truncated`` (the last character is none of ``.!?``); the first that applies
    counts.  A null role or text is empty.  Rows without a ``conv_id`` are one
    conversation.  A plan is read by :func:`choose`.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "ordered-turns")
    order_turns(turns).write.parquet(folder)
    ordered = spark.read.parquet(folder)

    folder = new_work_dir(spark, "turn-chunks")
    chunk = F.shiftright("place", CHUNK_BITS).alias("chunk")
    steps = F.array_sort(F.collect_list(F.struct("place", "code")))
    rows = ordered.groupBy("conv_id", chunk).agg(F.min("place").alias("start"), steps.alias("steps"))
    spans = rows.groupBy(F.col("conv_id").alias("c")).agg(F.min("chunk").alias("first_chunk"), F.max("chunk").alias("last_chunk"))
    rows.join(spans, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id", "chunk", "start", F.col("steps.code").alias("codes"),
        (F.col("chunk") == F.col("first_chunk")).alias("first"), (F.col("chunk") == F.col("last_chunk")).alias("last"),
    ).write.parquet(folder)
    chunks = spark.read.parquet(folder)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        closing = {NOTHING: "", SYSTEM: "UA", USER: "A", ASSISTANT: ""}
        for batch in batches:
            found = []
            for codes, after, state, last in zip(batch["codes"], batch["after"], batch["state"], batch["last"]):
                plans, state = trace(codes.tolist(), after, state)
                found.append([*plans[:-1], plans[-1] + closing[state]] if last else plans)
            yield batch[["start"]].assign(plans=found)

    whole = chunks.where("first and last").select("start", "codes", "last", F.lit(FINAL).cast("long").alias("after"), F.lit(NOTHING).cast("long").alias("state"))
    parts = chunks.where("not (first and last)")
    settled = settle_chunks(parts).select(F.col("conv_id").alias("c"), F.col("chunk").alias("n"), "after", "state")
    parts = parts.join(settled, (F.col("chunk") == F.col("n")) & F.col("conv_id").eqNullSafe(F.col("c"))).select(whole.columns)
    plans = whole.union(parts).mapInPandas(plan, "start bigint, plans array<string>")
    by_place = plans.select("start", F.posexplode("plans").alias("i", "plan")).select((F.col("start") + F.col("i")).alias("place"), "plan")
    return ordered.join(by_place, "place")


def repair_digest(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and letters of the repair, and a digest of it.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles can't follow
    each other.  Each conversation is read in order and never held as a whole.
    """
    letters = str.maketrans("dkuaUA", "DKRRII")
    price = {"D": DELETE, "K": KEEP, "R": REROLE, "I": INSERT}
    roles = {"u": "user", "a": "assistant"}

    class Summary:
        def __init__(self, conv_id):
            self.conv_id, self.lowest, self.turn, self.turns = conv_id, None, None, 0
            self.faults, self.illegal, self.cost, self.last = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, None
            self.audit, self.digest, self.begun = [], hashlib.sha256(), False

        def add(self, turn, role, text, fault, plan):
            if turn is not None and turn != self.turn:
                self.lowest = turn if self.lowest is None else self.lowest
                self.turn, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.last is not None and self.last + role[:1] not in ("su", "ua", "au")
            self.last = role[:1]
            edits = plan.translate(letters)
            self.audit.append(edits)
            self.cost += sum(price[edit] for edit in edits) + (TRUNCATED if fault == "truncated" and "D" not in edits else 0)
            for letter in plan.replace("d", ""):
                said = f"{role if letter == 'k' else roles[letter.lower()]}:{'' if letter.isupper() else text}"
                self.digest.update(("\n" * self.begun + said).encode("utf-8"))
                self.begun = True

        def row(self):
            gaps = 0 if self.turn is None else self.turn - self.lowest + 1 - self.turns
            return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = Summary(conv_id)
                current.add(*turn)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    schema = ", ".join(f"{name} {'string' if name in ('audit', 'repaired_sha256') else 'bigint'}" for name in names)
    planned = repair_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return planned.select("conv_id", "turn", "role", "text", "fault", "plan").mapInPandas(summarise, schema)
