"""Repair the turn structure of conversations at the least cost.

A sound conversation has the roles ``(system)? (user assistant)+``, or no turn at all.
Blank turns and repeats of an earlier turn must go; other turns may be kept, given
another role or dropped, and empty turns may be put in.  The cheapest repair is found by
Wagner-Fischer alignment of the turns to the alternating role string of each feasible
length.  Ukkonen's bands leave out cells that cannot beat the cheapest alignment so far,
and the audits traced back from equally cheap ones are compared.

A long conversation is cut into blocks of turns.  A block is aligned for every state of
the role pattern in which it may begin and end, and neighbouring blocks are joined by
their cheapest common state, so one conversation can be worked on by many tasks.  Texts
take no part in this; they are read once more, in order, to write the repaired turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
BLOCK_TURNS = 16
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# Where a conversation may stand between two turns: before the first one, after the
# system turn, before a user's turn, before an assistant's turn.
START, OPENED, USER, ASSISTANT = range(4)
STATES = (START, OPENED, USER, ASSISTANT)
COMPLETE = (START, USER)

# How a turn's state is written for the alignment: its role's initial, upper case when
# the text is cut off; x for a turn that must go.
GONE = "x"

CHUNKS = ("conv_id {id}, chunk long, faults array<long>, first string, last string, illegal long, "
          "paths array<struct<begin:int,end:int,cost:long,audit:string>>")
TURN_ORDER = ["conv_id", "turn", "role", "digest"]


def _targets(begin: int, length: int) -> Iterator[tuple[str, int]]:
    """Role strings of a length that may follow a state, each with the state after it."""
    if length == 0:
        yield "", begin
        return
    turns = "au" if begin == ASSISTANT else "ua"
    text = (turns * length)[:length]
    yield text, ASSISTANT if text[-1] == "u" else USER
    if begin == START:
        text = "s" + text[:-1]
        yield text, {"s": OPENED, "u": ASSISTANT, "a": USER}[text[-1]]


def _aligned(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to the role string, if they cost ``limit`` or less.

    Of equally cheap edits the ones whose initials sort first are given.
    """
    rows, columns = len(turns), len(target)
    shift = rows - columns
    if (DELETE if shift > 0 else INSERT) * abs(shift) > limit:
        return None
    # More deletions or insertions than these, ahead of the other kind, cost too much.
    ahead = max(shift, 0, (limit + INSERT * shift) // (DELETE + INSERT))
    behind = max(-shift, 0, (limit - DELETE * shift) // (DELETE + INSERT))
    never = limit + 1
    costs = [[never] * (columns + 2) for _ in range(rows + 2)]
    for i in range(rows, -1, -1):
        here, below = costs[i], costs[i + 1]
        turn = turns[i] if i < rows else GONE
        cut = TRUNCATED if turn.isupper() else 0
        role = turn.lower()
        for j in range(min(columns, i + behind), max(0, i - ahead) - 1, -1):
            best = below[j] + DELETE
            if j < columns:
                wanted = target[j]
                if wanted != "s":
                    best = min(best, here[j + 1] + INSERT)
                if role == wanted:
                    best = min(best, below[j + 1] + cut + KEEP)
                elif wanted != "s" and turn != GONE:
                    best = min(best, below[j + 1] + cut + REROLE)
            elif i == rows:
                best = 0
            here[j] = best
    if costs[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < rows or j < columns:
        left = costs[i][j]
        if i < rows and left == costs[i + 1][j] + DELETE:
            letter, i = "D", i + 1
        elif j < columns and target[j] != "s" and left == costs[i][j + 1] + INSERT:
            letter, j = "I", j + 1
        else:
            letter, i, j = "K" if turns[i].lower() == target[j] else "R", i + 1, j + 1
        audit.append(letter)
    return costs[0][0], "".join(audit)


def block_paths(turns: str, begin: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a block from one state to each state it can end in."""
    best: dict[int, tuple[int, str]] = {}
    stay = sum(turn != GONE for turn in turns)
    # Giving every turn that may stay a new role costs less than this, whatever the end.
    most = DELETE * len(turns) + (REROLE + TRUNCATED) * stay + 2 * INSERT
    shorter, longer = range(stay, -1, -1), range(stay + 1, stay + 1 + most // INSERT)
    for length in (n for pair in zip_longest(shorter, longer) for n in pair if n is not None):
        for target, end in _targets(begin, length):
            found = _aligned(turns, target, best[end][0] if end in best else most)
            if found:
                best[end] = min(found, best.get(end, found))
    return best


def joined_paths(left: dict, right: dict) -> dict:
    """Cheapest edits of two neighbouring stretches, by first and last state."""
    joined: dict = {}
    for (begin, middle), (cost, audit) in left.items():
        for (start, end), (more, rest) in right.items():
            if start == middle:
                path = (cost + more, audit + rest)
                joined[begin, end] = min(path, joined.get((begin, end), path))
    return joined


def merged_paths(tables: list[dict]) -> dict:
    """The paths of neighbouring stretches joined into those of the whole."""
    while len(tables) > 1:
        tables = [joined_paths(*tables[at:at + 2]) if at + 1 < len(tables) else tables[at]
                  for at in range(0, len(tables), 2)]
    return tables[0]


def stretch_paths(turns: str, begins: tuple[int, ...],
                  paths_of: Callable[[str, int], dict] = block_paths) -> dict:
    """Cheapest edits of any number of turns, by first and last state."""
    blocks = [turns[at:at + BLOCK_TURNS] for at in range(0, len(turns), BLOCK_TURNS)]
    return merged_paths([{(begin, end): path for begin in (STATES if number else begins)
                          for end, path in paths_of(block, begin).items()}
                         for number, block in enumerate(blocks)])


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn without its text: role, digest of role and text, and its first fault.

    ``fault`` is 1 for a blank text, 2 for a repeat of an earlier turn, 3 for a text cut
    off before its end, else 0.  Null texts and roles count as one blank.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    ending = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    plain = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat_ws("\n", role, text))).alias("digest"), ending.alias("ending"))
    seen = Window.partitionBy("conv_id", "digest").orderBy("turn")
    return plain.withColumn("copy", F.row_number().over(seen)).select(
        *TURN_ORDER, F.when(F.col("ending") == "", 1).when(F.col("copy") > 1, 2)
        .when(~F.col("ending").isin(".", "!", "?"), 3).otherwise(0).alias("fault"))


def _code(initial: str, fault: int) -> str:
    if fault in (1, 2):
        return GONE
    code = initial if initial in ("s", "u", "a") else "o"
    return code.upper() if fault == 3 else code


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the conversations of a task; only the first may have begun in another one."""
    schema, state = None, {"number": 0}
    paths_of = lru_cache(maxsize=100_000)(block_paths)  # most conversations look alike

    def finished() -> dict:
        initials = "".join(state["initials"])
        begins = STATES if state["number"] == 1 else (START,)
        paths = stretch_paths("".join(state["codes"]), begins, paths_of)
        return {"conv_id": state["id"], "chunk": state["chunk"],
                "faults": state["faults"], "first": initials[0], "last": initials[-1],
                "illegal": sum(initials[at:at + 2] not in ("su", "ua", "au")
                               for at in range(len(initials) - 1)),
                "paths": [{"begin": begin, "end": end, "cost": cost, "audit": audit}
                          for (begin, end), (cost, audit) in paths.items()]}

    for batch in batches:
        schema = schema or pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), ("chunk", pa.int64()),
            ("faults", pa.list_(pa.int64())), ("first", pa.string()), ("last", pa.string()),
            ("illegal", pa.int64()), ("paths", pa.list_(pa.struct([
                ("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                ("audit", pa.string())])))])
        done = []
        for conv, chunk, initial, fault in zip(*(batch.column(name).to_pylist() for name in (
                "conv_id", "chunk", "initial", "fault")), strict=True):
            if state["number"] == 0 or conv != state["id"]:
                if state["number"]:
                    done.append(finished())
                state = {"number": state["number"] + 1, "id": conv, "chunk": chunk,
                         "codes": [], "initials": [], "faults": [0, 0, 0]}
            state["codes"].append(_code(initial, fault))
            state["initials"].append(initial)
            if fault:
                state["faults"][fault - 1] += 1
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if state["number"]:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the chunks of each conversation, in order."""
    for batch in batches:
        rows = []
        for conv, chunks in zip(batch.column("conv_id").to_pylist(),
                                batch.column("chunks").to_pylist(), strict=True):
            tables = [{(path["begin"], path["end"]): (path["cost"], path["audit"])
                       for path in chunk["paths"]} for chunk in chunks]
            cost, audit = min(path for (begin, end), path in merged_paths(tables).items()
                              if begin == START and end in COMPLETE)
            borders = [one["last"] + two["first"] for one, two in zip(
                chunks, chunks[1:], strict=False)]
            blank, duplicate, truncated = (sum(chunk["faults"][fault] for chunk in chunks)
                                           for fault in range(3))
            rows.append((conv, blank, duplicate, truncated, cost, audit, sum(
                chunk["illegal"] for chunk in chunks) + sum(
                    border not in ("su", "ua", "au") for border in borders)))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], batch.schema.field("conv_id").type),
             *(pa.array(columns[k], pa.int64()) for k in (1, 2, 3, 6, 4)),
             pa.array(columns[5], pa.string())],
            ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Turns go by
    number, nulls first; turns of equal number by role and text digest.  Returns conv_id,
    gaps (missing turn numbers), blank, duplicate, truncated (turns by their first
    fault), illegal (neighbouring roles that may not follow each other), cost, and audit:
    the initials of Delete, Insert, Keep and Rerole in order, the first in ASCII order
    among equally cheap ones.
    """
    marked = marked_turns(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = marked.repartitionByRange(*TURN_ORDER).sortWithinPartitions(*TURN_ORDER).select(
        "conv_id", F.spark_partition_id().cast("long").alias("chunk"),
        F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), "fault")
    chunks = ordered.mapInArrow(_chunks, CHUNKS.format(id=kind))
    fields = [name for name in chunks.columns if name != "conv_id"]
    whole = chunks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("chunks")).mapInArrow(
            _whole, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string")
    numbers = marked.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return whole.join(numbers, whole["conv_id"].eqNullSafe(numbers["conv_id"])).select(
        whole["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to its turns as they come by."""
    conv, audit, at, place, before = None, "", 0, 0, ""
    for batch in batches:
        rows = []

        def added(role: str, text: str) -> None:
            nonlocal place, before
            rows.append((conv, place, role, text))
            place, before = place + 1, role[:1]

        def inserted() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                added(ROLES["a" if before == "u" else "u"], "")
                at += 1

        for owner, edits, role, text in zip(*(batch.column(name).to_pylist() for name in (
                "conv_id", "audit", "role", "text")), strict=True):
            if edits is not None:
                conv, audit, at, place, before = owner, edits, 0, 0, ""
                inserted()
                continue
            if audit[at] == "K":
                added(role, text)
            elif audit[at] == "R":
                added(ROLES["a" if before == "u" else "u"], text)
            at += 1
            inserted()
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], batch.schema.field("conv_id").type),
             pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
             pa.array(columns[3], pa.string())], ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audits``: conv_id, place (from 0), role and text.

    The rows of a conversation lie in one partition, in order.  They stream by, so a task
    holds one batch of turns and the edits of one conversation at a time.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    nothing = F.lit(None).cast("string")
    rows = turns.select("conv_id", nothing.alias("audit"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), F.unhex(F.md5(F.concat_ws("\n", role, text))).alias(
                            "digest"), text.alias("text"))
    heads = audits.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"),
                          nothing.alias("role"), F.lit(None).cast("binary").alias("digest"),
                          nothing.alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "digest").select(
            "conv_id", "audit", "role", "text").mapInArrow(
                _edited, f"conv_id {kind}, place long, role string, text string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, running, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for owner, place, role, text in zip(*(batch.column(name).to_pylist() for name in (
                "conv_id", "place", "role", "text")), strict=True):
            if place == 0:
                if running:
                    done.append((conv, running.hexdigest()))
                conv, running = owner, hashlib.sha256()
            running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digests(done, kind)
    if running:
        yield _digests([(conv, running.hexdigest())], kind)


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[0] for row in rows], kind), pa.array([row[1] for row in rows], pa.string())],
        ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every listed conversation and a checksum of its repaired turns.

    ``conversations`` has one conv_id a row.  One without turns has zeros, no edits and
    the checksum of empty text.
    """
    audits = audit_conversations(turns)
    repaired = repaired_turns(turns, audits)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired.mapInArrow(_hashed, f"conv_id {kind}, repaired_sha256 string")

    def with_all(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left["conv_id"].eqNullSafe(right["conv_id"]), "left").drop(
            right["conv_id"])

    def or_else(name: str, value: Column) -> Column:
        return F.coalesce(name, value).alias(name)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return with_all(with_all(conversations, audits), digests).select(
        "conv_id", *(or_else(name, F.lit(0).cast("long")) for name in counts),
        or_else("audit", F.lit("")), or_else("repaired_sha256", F.sha2(F.lit(""), 256)))
