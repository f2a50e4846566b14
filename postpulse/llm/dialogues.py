"""Repair the order of speakers in conversations at the least cost.

A sound conversation has the roles ``(s?(ua)+)?``: an optional system turn, then
user and assistant in turn. Roles are told apart by their first letter. Turns
stand in order of ``turn``, nulls first; turns that share it in order of role
and text. A null role or text counts as one space. The first fault of a turn
counts: *blank* (nothing but white space), *duplicate* (same role and text as an
earlier turn of the conversation) or *truncated* (does not end with ``.``, ``!``
or ``?``).

Edits, one letter each in the audit: K keeps a turn, R gives it the role user or
assistant (3), D deletes it (4; blank and duplicate turns must go), I inserts an
empty user or assistant turn (3). A truncated turn that stays costs 3 more. The
cheapest edits win; of equally cheap ones the first in ASCII order.

1. Only facts about turns are brought together by conversation (a digest, not
   the text). A conversation's audit has a letter for each turn and is one value,
   so its facts fit a task as well.
2. A depth-first branch-and-bound search finds the edits (:func:`search`).
3. Texts are joined back by digest, spread over all tasks.

A null ``conv_id`` is a conversation of its own. An empty table has no
conversations. Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.storage import run_folder, write_table

#: What a repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3
#: Turns that are searched at once.
STRETCH = 16
#: Answers for conversations of up to so many turns are remembered.
SHORT = 64
#: Two inserts and a deleted system turn bring any repair to where any other one stands.
SLACK = 2 * INSERT + DELETE

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
LEGAL = {"su", "ua", "au"}
WHITE = r"[ \x09-\x0D]"


def lower_bounds(roles: str, faults: str, last: bool) -> list[int]:
    """What the turns from each place on cost at least, whatever comes before them.

    Besides the cost that a turn has by itself, two neighbours that cannot both
    stay as they are need an edit. Each turn counts in one such pair at most.
    """
    bounds = [0] * (len(roles) + 1)
    own = 0
    # Most that disjoint pairs cost from the turn after, and from the one after that.
    near, far = 0, 0
    follower = ("end", False) if last else None
    for k in range(len(roles) - 1, -1, -1):
        role, cut = roles[k], faults[k] == "t"
        if faults[k] in "bd":
            own += DELETE
        elif role not in "sua":
            own += DELETE if cut else RENAME
            near, far, follower = max(near, far), max(near, far), None
        else:
            own += TRUNCATED if cut else 0
            fits = follower is None or (role == "a" if follower[0] == "end" else role + follower[0] in LEGAL)
            pair = 0 if fits else DELETE - TRUNCATED if cut or follower[1] else INSERT
            near, far, follower = max(near, pair + far), near, (role, cut)
        bounds[k] = own + near
    return bounds


def search(roles: str, faults: str, roots: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The best ``(cost, audit)`` for each state after these turns, from the best for each state before them.

    Depth first with an explicit stack. A node is a place and a state; its table
    entry is the best way found to it, and a worse one is not followed. Nor is
    one whose lower bound exceeds the best complete way, the incumbent. With
    ``last`` the conversation must be sound after these turns and only the
    incumbent is returned.
    """
    bounds, size = lower_bounds(roles, faults, last), len(roles)
    table = {(0, state): way for state, way in roots.items()}
    stack = [(0, state, *way) for state, way in sorted(roots.items(), key=lambda root: root[1], reverse=True)]
    incumbent = None
    while stack:
        at, state, cost, audit = stack.pop()
        if table[at, state] != (cost, audit):
            continue
        if incumbent and (cost + bounds[at] - (0 if last else SLACK), audit if last else "") > incumbent:
            continue
        if at == size and (not last or state in (NOTHING, ASSISTANT)):
            incumbent = min(incumbent or (cost, audit), (cost, audit))
        following, wanted = (ASSISTANT, "a") if state == USER else (USER, "u")
        steps = [(at, following, INSERT, "I")]
        if at < size:
            steps.append((at + 1, state, DELETE, "D"))
            if faults[at] not in "bd":
                extra = TRUNCATED if faults[at] == "t" else 0
                if roles[at] == wanted:
                    steps.append((at + 1, following, extra, "K"))
                elif roles[at] == "s" and state == NOTHING:
                    steps.append((at + 1, SYSTEM, extra, "K"))
                steps.append((at + 1, following, RENAME + extra, "R"))
        # The most promising step is pushed last and so followed first.
        for place, then, price, letter in sorted(steps, key=lambda x: (x[2] + bounds[x[0]], x[3]), reverse=True):
            way = (cost + price, audit + letter)
            if (place, then) not in table or way < table[place, then]:
                table[place, then] = way
                stack.append((place, then, *way))
    if last:
        return {ASSISTANT: incumbent}
    return {state: way for (place, state), way in table.items() if place == size}


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the best repair; roles and faults have one letter for each turn.

    Faults are ``b``, ``d``, ``t`` or ``.`` for none. Conversations are searched
    stretch by stretch, keeping the best way to each state between them.
    """
    ways = {NOTHING: (0, "")}
    for k in range(0, max(1, len(roles)), STRETCH):
        ways = search(roles[k : k + STRETCH], faults[k : k + STRETCH], ways, k + STRETCH >= len(roles))
    return ways[ASSISTANT]


#: Short conversations repeat their patterns of roles and faults.
remembered_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def written_roles(roles: list[str], audit: str) -> Iterator[tuple[str, int | None, str]]:
    """Edit, number of the turn (none for an inserted one) and role of each turn that a repair leaves."""
    turn, due = 0, "user"
    for edit in audit:
        if edit == "D":
            turn += 1
            continue
        role = roles[turn] if edit == "K" else due
        yield edit, None if edit == "I" else turn, role
        turn += edit != "I"
        due = "assistant" if role[0] == "u" else "user"


def repair(turns: list[tuple]) -> tuple[list[int], str, list[tuple]]:
    """Counts, audit and remaining turns of one conversation from its facts in order."""
    seen, faults = set(), []
    for _, _, mark, digest in turns:
        faults.append("d" if mark != "b" and digest in seen else mark)
        seen.add(digest)
    roles = [x[1] for x in turns]
    letters = "".join(role[:1] or " " for role in roles)
    cost, audit = (remembered_edits if len(turns) <= SHORT else cheapest_edits)(letters, "".join(faults))
    known = {x[0] for x in turns} - {None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(letters, letters[1:]))
    left = [(edit, None if k is None else turns[k][3], role) for edit, k, role in written_roles(roles, audit)]
    return [gaps, *(faults.count(x) for x in "bdt"), illegal, cost], audit, left


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows that follow each other with the same first value, without it."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, members in groupby(rows, key=lambda row: row[0]):
        yield key, (row[1:] for row in members)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired turns.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. The first result
    has ``conv_id``, the counts ``gaps`` (numbers missing between the first and
    last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    whose roles cannot follow each other) and ``cost``, and the ``audit``. The
    second has ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    named = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.length("role"), F.lit(":"), "role", "text")
    rows = rows.withColumn("digest", F.unhex(F.sha2(named, 256)))
    mark = F.when(~F.col("text").rlike(r"[^ \x09-\x0D]"), "b").when(F.col("text").rlike(rf"[.!?]{WHITE}*\z"), ".").otherwise("t")
    facts = rows.select("conv_id", "turn", "role", mark.alias("mark"), "digest", F.substring("text", 1, 100).alias("opening"))
    ordered = facts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "opening", "digest").drop("opening")

    found = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("digest", pa.binary()), *((x, pa.int64()) for x in COUNTS), ("audit", pa.string())])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conversation, members in groups(batches):
                counts, audit, left = repair(list(members))
                yield (conversation, None, None, None, None, *counts, audit)
                for place, (edit, digest, role) in enumerate(left):
                    yield (conversation, place, edit, role, digest, *[None] * (len(COUNTS) + 1))

        return in_batches(results(), found)

    kinds = "conv_id long, place long, edit string, role string, digest binary, " + ", ".join(f"{x} long" for x in COUNTS) + ", audit string"
    edits = write_table(ordered.mapInArrow(solve, kinds), f"{run_folder(turns.sparkSession, 'dialogues')}/edits")
    # Of equal turns at most one stays, so a digest stands for one turn.
    texts = rows.groupBy("digest").agg(F.first("text").alias("text"))
    columns = ["conv_id", "place", "edit", "role", "text"]
    kept = edits.where("digest IS NOT NULL").join(texts, "digest").select(columns)
    added = edits.where("edit = 'I'").withColumn("text", F.lit("")).select(columns)
    return edits.where("place IS NULL").select("conv_id", *COUNTS, "audit"), kept.unionByName(added)


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's lines ``role:text``, read in order without holding them."""
    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conversation, members in groups(batches):
                total = hashlib.sha256()
                for place, line in members:
                    total.update((f"\n{line}" if place else line).encode())
                yield conversation, total.hexdigest()

        return in_batches(results(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Counts, cost, audit and digest of the repaired text for each ``conv_id`` of ``conversations``.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    listed = conversations.select(F.col("conv_id").cast("long").alias("listed")).distinct()
    digests = text_digests(repaired).withColumnRenamed("conv_id", "digested")
    joined = listed.join(report, F.col("listed").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("listed").eqNullSafe(F.col("digested")), "left")
    return joined.select(
        F.col("listed").alias("conv_id"),
        *[F.coalesce(x, F.lit(0)).alias(x) for x in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
