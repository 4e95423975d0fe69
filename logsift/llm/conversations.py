"""Faults in conversations, and the cheapest edits that make them alternate between user and assistant.

A conversation may begin with a system turn; then user and assistant take turns, and the
assistant has the last word. Turns can be kept, given another role, deleted or inserted. An
iterative-deepening search tries edits in the order of their letters under rising bounds of
cost, so the first repair that it finds is the cheapest and, of equally cheap ones, the first
in that order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Who may speak next, by the initial of the turn before; "" is the beginning. The first one listed can be inserted.
NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
MUST_GO = "-"
BLOCK_TURNS = 8
SEGMENT_TURNS = 1 << 12
COUNTS = ("gaps", "blank", "duplicate", "truncated")
RESULT = f"conv_id {{}}, {', '.join(f'{name} long' for name in COUNTS)}, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache(maxsize=1 << 16)
def search(turns: str, before: str, after: str | None = None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns``, one character each; the first in order of equally cheap ones.

    A turn is the initial of its role, in upper case if it is cut off, or MUST_GO. ``before`` is
    the initial of the last turn before them. With ``after``, the last turn left must have that
    initial, and nothing is inserted behind the last of ``turns``; None if that can't be.
    """
    if after in ("", "s") and after != before and (after == "" or before != "" or "s" not in turns.lower()):
        return None
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + _least_cost(turn))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}

    def edit(i: int, last: str, left: int) -> str | None:
        if i == len(turns) and (last in ENDS if after is None else last == after):
            return ""
        if i == len(turns) and after is not None or failed.get((i, last), -1) >= left:
            return None
        following = NEXT[last][0]
        options = [(DELETE, COSTS[DELETE], i + 1, last)] if i < len(turns) else []
        options.append((INSERT, COSTS[INSERT], i, following))
        if i < len(turns) and turns[i] != MUST_GO:
            role, cut_off = turns[i].lower(), TRUNCATED_COST * turns[i].isupper()
            if role in NEXT[last]:
                options.append((KEEP, COSTS[KEEP] + cut_off, i + 1, role))
            options.append((REROLE, COSTS[REROLE] + cut_off, i + 1, following))
        for letter, cost, at, then in options:
            if cost + least[at] <= left and (rest := edit(at, then, left - cost)) is not None:
                return letter + rest
        failed[i, last] = left
        return None

    for bound in count(least[0]):
        if (letters := edit(0, before, bound)) is not None:
            return bound, letters


def _least_cost(turn: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    if turn == MUST_GO:
        return COSTS[DELETE]
    return min(COSTS[DELETE], TRUNCATED_COST * turn.isupper() + (0 if turn.lower() in NEXT else COSTS[REROLE]))


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """As ``search`` from the beginning to the end, block by block in long conversations.

    Each block is searched for every turn that can stand before and behind it, which keeps the
    time in proportion to the length. Of repairs of equal cost, none is the beginning of
    another within a block, so the first block in which they differ decides between them.
    """
    blocks = [turns[i:i + BLOCK_TURNS] for i in range(0, len(turns), BLOCK_TURNS)] or [""]
    costs = {last: found for last in NEXT if (found := search(blocks[-1], last))}
    best = [{last: (cost, letters, "") for last, (cost, letters) in costs.items()}]
    for block in reversed(blocks[:-1]):
        here = {}
        for last in NEXT if len(best) < len(blocks) - 1 else [""]:
            ways = [(found[0] + best[-1][then][0], found[1], then) for then in NEXT if (found := search(block, last, then))]
            here[last] = min(ways)
        best.append(here)
    letters, last = [], ""
    total = best[-1][""][0]
    for block in reversed(best):
        _, part, last = block[last]
        letters.append(part)
    return total, "".join(letters)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add illegal neighbours and the cheapest edits to rows with ``turns`` and ``initials``."""
    legal = {a + b for a, following in NEXT.items() if a for b in following}
    for batch in batches:
        found = [cheapest_edits(turns) for turns in batch.column("turns").to_pylist()]
        illegal = [sum(i[n:n + 2] not in legal for n in range(len(i) - 1)) for i in batch.column("initials").to_pylist()]
        kept = batch.drop_columns(["turns", "initials"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(illegal, pa.int64()), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
            names=[*kept.schema.names, "illegal", "cost", "audit"])


class Repair:
    """Hash of a conversation while its turns pass by in order: nothing of them is kept."""

    def __init__(self, edits: str) -> None:
        self.edits, self.last, self.hash, self.size = iter(edits), "", hashlib.sha256(), 0

    def _add(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.size else ''}{role}:{text}".encode())
        self.last, self.size = role[0], self.size + 1

    def take(self, role: str | None = None, text: str = "") -> None:
        """Insert what comes before a turn and edit the turn; without one, insert what is left."""
        for letter in self.edits:
            new = ROLES[NEXT[self.last][0]]
            if letter != INSERT:
                if letter != DELETE:
                    self._add(role if letter == KEEP else new, text)
                return
            self._add(new, "")


def _hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of repaired conversations: each comes as a row with its edits, followed by its turns in order."""
    row, repair = None, None

    def finish() -> dict:
        repair.take()
        return row | {"repaired_sha256": repair.hash.hexdigest()}

    schema = None
    for batch in batches:
        if schema is None:
            fields = [f for f in batch.schema if f.name not in ("place", "role", "text")]
            schema = pa.schema([*fields, ("repaired_sha256", pa.string())])
        done = []
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        heads = batch.select([f.name for f in fields])
        for i, edits in enumerate(batch.column("audit").to_pylist()):
            if edits is None:
                repair.take(roles[i], texts[i])
            else:
                done += [finish()] if row else []
                row, repair = heads.slice(i, 1).to_pylist()[0], Repair(edits)
        yield pa.RecordBatch.from_pylist(done, schema)
    if row:
        yield pa.RecordBatch.from_pylist([finish()], schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Count the faults of each conversation and find its cheapest repair.

    Takes conv_id, turn, role and text; a null role or text counts as one space. Turns are taken
    by ``turn``, nulls first, and those of equal number by role and a hash of the text. Returns one row
    per conv_id: gaps (numbers missing between the first and the last turn), blank, duplicate and truncated (turns with that
    fault, each counted for its first), illegal (neighbours that can't follow one another), cost and
    audit (the cheapest edits) and repaired_sha256 (of ``role:text`` lines after them).
    Blank and duplicate turns are always deleted. An empty table gives an empty one.

    The search needs one character per turn, gathered over stretches of a conversation first; texts
    are shuffled once and pass by in order, so a conversation of any length fits in a task.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    seen = F.rtrim(text, F.lit(WHITE_SPACE))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), role.alias("role"), content.alias("content"))
    turns = conversations.select("conv_id", place.alias("place"), role.alias("role"), text.alias("text"), seen.alias("seen"))

    first = Window.partitionBy("conv_id", "place.content").orderBy("place")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    fault = F.when(F.col("ending") == "", "blank").when(F.row_number().over(first) > 1, "duplicate").when(
        ~F.col("ending").isin(".", "!", "?"), "truncated")
    judged = turns.select("conv_id", "place", initial.alias("initial"), F.right("seen", F.lit(1)).alias("ending"),
                          F.row_number().over(first).alias("copy")).withColumn("fault", fault)
    code = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))

    def joined(rows: str, field: str):
        return F.concat_ws("", F.transform(F.array_sort(rows), lambda r: r[field]))

    numbered = F.when(F.col("place.numbered"), F.col("place.turn"))
    stretches = judged.groupBy("conv_id", F.col("place.numbered").alias("numbered"), F.floor(F.col("place.turn") / SEGMENT_TURNS).alias("stretch")).agg(
        F.collect_list(F.struct("place", "copy", code.alias("code"), "initial")).alias("rows"), F.min(numbered).alias("low"), F.max(numbered).alias("high"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in COUNTS[1:])
    ).select("conv_id", "low", "high", *COUNTS[1:], F.struct("numbered", "stretch", joined("rows", "code").alias("code"), joined("rows", "initial").alias("initial")).alias("part"),
             F.when(F.col("numbered"), F.size(F.array_distinct("rows.place.turn"))).otherwise(0).alias("numbers"))
    whole = stretches.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in COUNTS[1:]), F.collect_list("part").alias("parts"))
    key = conversations.schema["conv_id"].dataType.simpleString()
    kept = f"conv_id {key}, {', '.join(f'{name} long' for name in COUNTS)}"
    edits = whole.select("conv_id", *COUNTS, joined("parts", "code").alias("turns"), joined("parts", "initial").alias("initials")).mapInArrow(
        _judge, f"{kept}, illegal long, cost long, audit string")

    heads = edits.select("*", F.lit(None).cast(turns.schema["place"].dataType).alias("place"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = heads.unionByName(turns.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("place").isNotNull(), "place")
    return ordered.mapInArrow(_hash_repaired, RESULT.format(key))
