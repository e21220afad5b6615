"""Damaged conversations and their cheapest repair.

A conversation should have an optional system turn and then pairs of a user's and an assistant's
turn. Turns may be kept, given another role or deleted, and empty turns inserted, each at a cost.
The edits form a lattice: how many turns are done with, and which role came last. Two searches by
Dijkstra's method meet in it, one from the start and one from the end, and go on until every
cheapest path has been crossed; of these, the one whose edits read least in ASCII is taken.

The search needs one small number for each turn. Texts are only sorted, and pass one at a time.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.ordered import together
from tablewright.llm.workers import task

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What came last: nothing, a system turn, a user's, an assistant's. A conversation ends at the
# first (it is empty) or the last.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
# The turn that has to come next, which is also what is last after it.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A turn's code: its role (0 for others, 1 to 3 as above) and four times its fault.
WHOLE, TRUNCATED, DUPLICATE, BLANK = range(4)
FAR = 1 << 40

WHITE = r"\x20\x09-\x0D"


def steps(code: int, last: int) -> list[tuple[str, int, int]]:
    """Edits of a turn after ``last``: the letter, the cost, and what is last then; by letter."""
    role, fault = code & 3, code >> 2
    edits = [(DELETE, DELETE_COST, last)]
    if fault < DUPLICATE:
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == FOLLOWS[last] or (role == SYSTEM and last == BEGIN):
            edits.append((KEEP, more, role))
        if role != FOLLOWS[last]:
            edits.append((REROLE, REROLE_COST + more, FOLLOWS[last]))
    return edits


# By code: the edits after each of the four, and those that lead to each of them.
AFTER = [[steps(code, last) for last in range(4)] for code in range(16)]
BEFORE = [
    [[(cost, last) for last in range(4) for _, cost, now in AFTER[code][last] if now == to] for to in range(4)]
    for code in range(16)
]
INSERTED_AFTER = [[last for last in range(4) if FOLLOWS[last] == now] for now in range(4)]


def repair(codes: bytes) -> tuple[int, str]:
    """The cost of the cheapest edits of these turns, and their letters in order.

    A place in the lattice is four times the number of turns done with, plus what came last.
    """
    n = len(codes)
    ahead, behind = array("q", [FAR]) * (4 * n + 4), array("q", [FAR]) * (4 * n + 4)
    forward, backward = [(0, BEGIN)], [(0, 4 * n + BEGIN), (0, 4 * n + ASSISTANT)]
    ahead[BEGIN] = behind[4 * n + BEGIN] = behind[4 * n + ASSISTANT] = 0
    best = 0 if n == 0 else FAR
    # A path as cheap as the best may still be open while the two heaps add up to no more.
    while forward and backward and forward[0][0] + backward[0][0] <= best:
        if forward[0][0] <= backward[0][0]:
            spent, place = heappop(forward)
            if spent > ahead[place]:
                continue
            i, last = divmod(place, 4)
            moves = [(INSERT_COST, 4 * i + FOLLOWS[last])]
            if i < n:
                moves += [(cost, 4 * i + 4 + now) for _, cost, now in AFTER[codes[i]][last]]
            own, other, heap = ahead, behind, forward
        else:
            spent, place = heappop(backward)
            if spent > behind[place]:
                continue
            i, now = divmod(place, 4)
            moves = [(INSERT_COST, 4 * i + last) for last in INSERTED_AFTER[now]]
            if i:
                moves += [(cost, 4 * i - 4 + last) for cost, last in BEFORE[codes[i - 1]][now]]
            own, other, heap = behind, ahead, backward
        for cost, to in moves:
            if spent + cost < own[to]:
                own[to] = spent + cost
                heappush(heap, (spent + cost, to))
                best = min(best, spent + cost + other[to])
    return best, least_edits(codes, ahead, behind, best)


def least_edits(codes: bytes, ahead: array, behind: array, best: int) -> str:
    """The letters of the path that reads least, of all those that cost ``best``.

    ``ahead`` and ``behind`` are costs from the start and to the end, each known up to where the
    searches met. From there, the places on cheapest paths are followed back to the start.
    """
    on_path = bytearray(len(ahead))
    open_places = [place for place in range(len(ahead)) if ahead[place] + behind[place] == best]
    for place in open_places:
        on_path[place] = 1
    while open_places:
        i, now = divmod(place := open_places.pop(), 4)
        came = [(INSERT_COST, 4 * i + last) for last in INSERTED_AFTER[now]]
        if i:
            came += [(cost, 4 * i - 4 + last) for cost, last in BEFORE[codes[i - 1]][now]]
        for cost, before in came:
            if not on_path[before] and ahead[before] + cost == ahead[place]:
                on_path[before] = 1
                open_places.append(before)
    letters, i, last, spent = [], 0, BEGIN, 0
    while i < len(codes) or last not in (BEGIN, ASSISTANT) or spent < best:
        edits = [(letter, cost, i + 1, now) for letter, cost, now in AFTER[codes[i]][last]] if i < len(codes) else []
        for letter, cost, then, now in sorted([*edits, (INSERT, INSERT_COST, i, FOLLOWS[last])]):
            place = 4 * then + now
            if spent + cost + behind[place] == best or (on_path[place] and spent + cost == ahead[place]):
                letters.append(letter)
                i, last, spent = then, now, spent + cost
                break
    return "".join(letters)


@lru_cache(maxsize=4096)
def repair_short(codes: bytes) -> tuple[int, str]:
    """Many short conversations have the same roles and faults."""
    return repair(codes)


def mark_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, code, copy, digest`` of every turn, without texts.

    The first fault counts: no character but white space, a role and text that came before in
    the conversation, a last such character that ends no sentence.
    """
    said = F.concat(F.length("role"), F.lit(":"), "role", "text")
    role = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    marks = turns.select(
        "conv_id",
        "turn",
        F.sha2(said, 256).alias("digest"),
        F.when(F.length("role") > 0, role).otherwise(0).alias("role"),
        (~F.col("text").rlike(f"[^{WHITE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{WHITE}]*\z")).alias("cut"),
    )
    copies = Window.partitionBy("conv_id", "digest").orderBy("turn")
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(WHOLE)
    return marks.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", (F.col("role") + 4 * fault).alias("code"), "copy", "digest"
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the letters of its cheapest repair.

    ``gaps`` counts the turn numbers that are missing between the first and the last, ``illegal``
    the neighbours that may not follow each other.
    """
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, first, latest, different = None, bytearray(), None, None, 0

        def row() -> tuple:
            faults = [code >> 2 for code in codes]
            roles = [code & 3 for code in codes]
            legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
            illegal = sum(pair not in legal for pair in zip(roles, roles[1:], strict=False))
            cost, audit = (repair_short if len(codes) < 64 else repair)(bytes(codes))
            gaps = latest - first + 1 - different if different else 0
            return current, gaps, *[faults.count(x) for x in (BLANK, DUPLICATE, TRUNCATED)], illegal, cost, audit

        for batch in batches:
            done = []
            for own, turn, code in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "code")], strict=True):
                if codes and own != current:
                    done.append(row())
                    codes, first, latest, different = bytearray(), None, None, 0
                current = own
                codes.append(code)
                if turn is not None and turn != latest:
                    first, latest, different = turn if first is None else first, turn, different + 1
            if done:
                yield table(done)
        if codes:
            yield table([row()])

    def table(done: list[tuple]) -> pa.RecordBatch:
        kinds = [None, *[pa.int64()] * len(fields), pa.string()]
        columns = [pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", *fields, "audit"])

    ordered = together(mark_faults(turns), "conv_id", "turn", "digest", "copy").select("conv_id", "turn", "code")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(task(run), f"conv_id {kind}, {', '.join(f'{c} long' for c in fields)}, audit string")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text``, each one's turns in order.

    ``plans`` are those of :func:`plan_repairs`. Inserted turns have an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, at, last, position = None, "", 0, BEGIN, 0

        def insert_turns() -> Iterator[tuple]:
            nonlocal at, last, position
            while audit[at : at + 1] == INSERT:
                last = FOLLOWS[last]
                yield current, position, ROLES[last], ""
                at, position = at + 1, position + 1

        for batch in batches:
            made = []
            for own, plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")], strict=True):
                if plan is not None:
                    made += insert_turns()
                    current, audit, at, last, position = own, plan, 0, BEGIN, 0
                    continue
                made += insert_turns()
                edit, at = audit[at], at + 1
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    last = 1 + INITIALS.index(role[0])
                else:
                    last = FOLLOWS[last]
                    role = ROLES[last]
                made.append((current, position, role, text))
                position += 1
            if made:
                yield table(made)
        rest = list(insert_turns())
        if rest:
            yield table(rest)

    def table(made: list[tuple]) -> pa.RecordBatch:
        kinds = (None, pa.int64(), pa.string(), pa.string())
        columns = [pa.array(c, k) for c, k in zip(zip(*made, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "role", "text"])

    # A conversation's plan comes first, then its turns in the order in which they were judged.
    said = F.concat(F.length("role"), F.lit(":"), "role", "text")
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", F.sha2(said, 256).alias("digest"))
    first = plans.select("conv_id", "audit", *[F.lit(None).alias(c) for c in ("turn", "role", "text", "digest")])
    ordered = together(first.union(rows), "conv_id", F.col("audit").isNull(), "turn", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(task(run), f"conv_id {kind}, position long, role string, text string")


def filled(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with one space for a null role or text."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
