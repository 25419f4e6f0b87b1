"""Repair of conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn.  A shortest-path search over (turn, state) finds the
cheapest edits.  Often several sets of edits cost the same; the one whose
letters come first in the alphabet is taken, so that results never depend on
chance.  To find it, the arcs on cheapest paths are ranked by the next 1, 2, 4,
... letters that they lead to, as suffixes are ranked in a suffix array, and
the path is read off the doubled pointers.

Texts stay out of the search.  A task holds one byte for each turn of a
conversation, which is no more than its row of letters takes in the result;
texts then stream past their letters.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tickroute.llm.batches import column
from tickroute.llm.storage import written

# Letters of the edits, in their order; END closes a conversation.
END, DELETE, INSERT, KEEP, REROLE = range(5)
LETTERS = "\nDIKR"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1
NEVER = 1 << 40

# States: at the start, after a system turn, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "?sua"

# What a turn is, as one number: the state it would lead to (0 for other roles),
# plus CUT if it is cut off; GONE if it has to go; CLOSE after the last turn.
CUT, GONE, CLOSE = 4, 8, 9
BLOCK = 4096

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
WHITE_SPACE = " \t\n\v\f\r"


def follows(state: int, initial: int) -> bool:
    """Whether a turn may stand after ``state``."""
    return initial == DUE[state] or (initial == SYSTEM and state == START)


@lru_cache(maxsize=None)
def before(code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """The least costs to the end from each state before a turn, given those after it.

    Returns the smallest cost, the others relative to it, and for each state and
    letter where a cheapest path goes on: the state, plus 4 if past the turn, or -1.
    """
    ways: dict[tuple[int, int], tuple[int, int]] = {}
    for state in range(4):
        if code == CLOSE:
            if state in (START, ASSISTANT):
                ways[state, END] = 0, 4 + START
            continue
        ways[state, DELETE] = DELETE_COST + after[state], 4 + state
        if code != GONE:
            cut, initial = CUT_COST * (code >= CUT), code % CUT
            ways[state, REROLE] = REROLE_COST + cut + after[DUE[state]], 4 + DUE[state]
            if follows(state, initial):
                ways[state, KEEP] = cut + after[initial], 4 + initial
    costs = [min((c for (s, _), (c, _) in ways.items() if s == state), default=NEVER) for state in range(4)]
    for _ in range(2):
        costs = [min(c, INSERT_COST + costs[DUE[state]]) for state, c in enumerate(costs)]
    ways.update({(state, INSERT): (INSERT_COST + costs[DUE[state]], DUE[state]) for state in range(4)})
    least = min(costs)
    arcs = [ways[s, x][1] if (s, x) in ways and ways[s, x][0] == costs[s] else -1 for s in range(4) for x in range(5)]
    return least, tuple(c - least for c in costs), tuple(arcs)


def least_path(arcs: np.ndarray, state: int) -> tuple[str, int]:
    """The letters that come first of all cheapest paths through a block of turns, and the state they lead to.

    ``arcs`` has a row for each turn, with the columns of :func:`before`.
    """
    n = len(arcs)
    at = np.flatnonzero(arcs.ravel() >= 0)
    source, letter, to = at // 5, at % 5, arcs.ravel()[at]
    target = (source // 4 + to // 4) * 4 + to % 4
    # behind the last turn each state has an arc to itself, which comes before all letters
    source, target = (np.concatenate([x, 4 * n + np.arange(4)]) for x in (source, target))
    rank = np.concatenate([letter + 1, np.zeros(4, np.int64)])
    letters = rank

    def leaving(node: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The arc of lowest rank from each node."""
        order = np.lexsort((rank, source))
        return order[np.searchsorted(source[order], node)]

    on, pointers = leaving(target, rank), []
    while 1 << len(pointers) <= 3 * n:
        pointers.append(on)
        rank = np.unique(rank * (len(rank) + 5) + rank[on], return_inverse=True)[1]
        on = on[on]
    path = leaving(np.array([state]), rank)
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]])
    path = path[: np.argmin(letters[path]) + 1]
    return "".join([LETTERS[x - 1] for x in letters[path[:-1]]]), int(source[path[-1]] % 4)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and the letters of the edits that repair one conversation."""
    patterns: dict[tuple[int, ...], int] = {}
    chosen, cost, after = array("H"), 0, (0, 0, 0, 0)
    for code in reversed(turns + bytes([CLOSE])):
        least, after, arcs = before(code, after)
        cost += least
        chosen.append(patterns.setdefault(arcs, len(patterns)))
    table, chosen = np.array(list(patterns), np.int64), np.array(chosen)[::-1]
    letters, state = [], START
    for i in range(0, len(chosen), BLOCK):
        found, state = least_path(table[chosen[i : i + BLOCK]], state)
        letters.append(found)
    return cost + after[START], "".join(letters)[:-1]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its rows, which lie next to one another."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: StructType, size: int = 2000) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), arrow.types)], schema=arrow)


def _turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and said, the digest of role and text; null roles and texts are empty."""
    role, text = (F.coalesce(column(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat_ws("\n", role, text).cast("binary")))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), said.alias("said"))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """A conversation's rows together and by turn; rows of one turn by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "said")


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row a conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``turns`` has conv_id, turn, role and text.  A turn is blank if it has only
    white space, duplicate if role and text were seen earlier, truncated if it
    does not end in ``.``, ``!`` or ``?``; the first of these counts.  gaps is the
    number of turns skipped, illegal the number of neighbours of roles that may not
    follow one another.  audit has the letters of the cheapest edits in order, the
    first in the alphabet among equals: K keeps a turn, R gives it the other
    role (2), D deletes it (3; blank and duplicate ones have to go), I
    inserts an empty turn (2).  A truncated turn that stays costs 1.

    Rows without a turn come first, and rows of one turn are taken by role and
    text.  Null roles and texts are empty.  Rows without a conv_id form one
    conversation.  Other columns are ignored; no rows give no rows.
    """
    core = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn")))
    marked = _turns(turns).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("role"), "said", (core == "").alias("blank"),
        (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    ).withColumn("earlier", earlier > 1)
    fault = F.when(F.col("blank"), BLANK).when(F.col("earlier"), DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    rows = _in_order(marked.withColumn("fault", fault.cast("int"))).select("conv_id", "turn", "role", "fault")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(FAULTS).fields])

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in _grouped(batches):
            codes, found, gaps, illegal = bytearray(), [0] * 4, 0, 0
            last_turn = last = None
            for _, turn, role, fault in group:
                initial = max(0, INITIALS.find(role or "?"))
                gaps += 0 if last_turn is None else max(0, turn - last_turn - 1)
                illegal += last is not None and (last == 0 or initial != DUE[last])
                last_turn, last = turn, initial
                found[fault] += 1
                codes.append(GONE if fault in (BLANK, DUPLICATE) else initial + CUT * (fault == TRUNCATED))
            yield (conv_id, gaps, *found[1:], illegal, *cheapest_edits(bytes(codes)))

    return rows.mapInArrow(lambda batches: _batches(examined(batches), schema), schema)


def repaired_turns(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`conversation_faults`: conv_id, place (from 0), role, text and edit.

    A conversation's turns lie in one partition, next to one another and in order.
    """
    texts = _turns(turns).withColumn("is_text", F.lit(True))
    edits = faults.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("said"), F.lit(False).alias("is_text"))
    rows = _in_order(texts.unionByName(edits), "is_text").select("conv_id", "role", "text")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("place long, role string, text string, edit string").fields])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in _grouped(batches):
            state, place = START, 0
            for letter in next(group)[2]:
                _, role, text = (None, "", "") if letter == "I" else next(group)
                if letter == "D":
                    continue
                state = INITIALS.index(role[0]) if letter == "K" else DUE[state]
                yield conv_id, place, role if letter == "K" else ROLES[state], text, letter
                place += 1

    return rows.mapInArrow(lambda batches: _batches(edited(batches), schema), schema)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """conv_id, repaired_sha256: the SHA-256 of each conversation's ``role:text`` lines, taken as they stream by."""
    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in _grouped(batches):
            digest = sha256()
            for _, place, role, text in group:
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    rows = repaired.select("conv_id", "place", "role", "text")
    return rows.mapInArrow(lambda batches: _batches(digests(batches), schema), schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The columns of :func:`conversation_faults` and the digest of each repaired conversation."""
    faults = written(conversation_faults(turns), "conversation_faults")
    digests = repaired_digests(repaired_turns(turns, faults)).withColumnRenamed("conv_id", "repaired_id")
    empty = F.lit(sha256().hexdigest())
    return faults.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        *faults.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256")
    )
