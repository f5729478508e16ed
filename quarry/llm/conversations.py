"""Repair of conversations with missing, repeated, empty, cut-off or misattributed turns.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn of a given one is a symbol: its role and its fault. Equal
consecutive symbols are collapsed into runs, and a run's cheapest edits are the power of one
min-plus matrix, put together from cached powers of two. Such matrices multiply in any
grouping, so a long conversation is cut into parts that are worked on independently; only
one matrix per part is brought together. The edits are then unrolled turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quarry.llm.tables import identified, in_order, stored

INSERT, REROLE, DELETE, KEEP_TRUNCATED = 3, 3, 4, 3
#: What the repaired turns end with so far, and which role may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: Cost of completing the last pair, and how many turns that inserts.
END = (0, 2 * INSERT, INSERT, 0)
#: Most turns that one row gives: two inserted ones before it, itself, and two after the last row.
TURNS_PER_ROW = 8
EDITS = "array<struct<_at: bigint, _row: struct<file: bigint, at: bigint>, edit: struct<edit: string, state: int>>>"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LEGAL = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
NEVER = 1 << 40
SPACES = " \t\n\x0b\x0c\r"


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: the edit's initial, the next state and the cost."""
    role, fault = divmod(symbol, 4)
    found = [("D", state, DELETE)]
    if fault in (SOUND, TRUNCATED):
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        if role == FOLLOWS[state] or (role == SYSTEM and state == START):
            found.append(("K", role, extra))
        found.append(("R", FOLLOWS[state], REROLE + extra))
    return found


SUMMARY = StructType([StructField("costs", ArrayType(LongType())), StructField("faults", ArrayType(LongType()))] + [StructField(name, LongType()) for name in ("illegal", "first", "last")])
JOINED = StructType([StructField("after", ArrayType(ArrayType(LongType())))] + [StructField(name, LongType()) for name in ("cost", "blank", "duplicate", "truncated", "illegal")])
EDITED = StructType([StructField("edit", StringType()), StructField("state", IntegerType())])


@lru_cache(maxsize=None)
def step(symbol: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Cheapest costs before a turn, given those after it, and each state's edits with the state they lead to.

    Of equally cheap edits the alphabetically first are taken.
    """
    before = [min(cost + after[to] for _, to, cost in _edits(symbol, state)) for state in range(4)]
    for _ in range(2):
        before = [min(before[state], INSERT + before[FOLLOWS[state]]) for state in range(4)]

    def choice(state: int) -> tuple[str, int]:
        options = {edit: to for edit, to, cost in _edits(symbol, state) if cost + after[to] == before[state]}
        if "D" in options or INSERT + before[FOLLOWS[state]] != before[state]:
            return min(options), options[min(options)]
        later, to = choice(FOLLOWS[state])
        return "I" + later, to

    return tuple(before), tuple(choice(state) for state in range(4))


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum((left[:, :, None] + right[None, :, :]).min(axis=1), NEVER)


@lru_cache(maxsize=None)
def power(symbol: int, k: int) -> np.ndarray:
    """Costs from state to state over 2 ** k turns of one symbol."""
    if k:
        return _times(power(symbol, k - 1), power(symbol, k - 1))
    columns = [step(symbol, tuple(0 if state == to else NEVER for state in range(4)))[0] for to in range(4)]
    return np.minimum(np.array(columns, np.int64).T, NEVER)


def product(symbols: np.ndarray) -> np.ndarray:
    """Costs from state to state over all the turns."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    for symbol, length in zip(symbols[starts].tolist(), np.diff(np.r_[starts, len(symbols)]).tolist(), strict=True):
        for k in range(length.bit_length()):
            if length >> k & 1:
                total = _times(total, power(symbol, k))
    return total


def unroll(symbols: list[int], after: list[int]) -> Callable[[int], tuple[list[tuple[str, int]], int]]:
    """Every turn's edits (insertions first) and the state before them, and the last state, as a function of the first one."""
    low, choices = min(after), []
    costs = tuple(cost - low for cost in after)
    for symbol in reversed(symbols):
        costs, chosen = step(symbol, costs)
        low = min(costs)
        costs = tuple(cost - low for cost in costs)
        choices.append(chosen)

    def walk(state: int) -> tuple[list[tuple[str, int]], int]:
        edits = []
        for chosen in reversed(choices):
            edit, to = chosen[state]
            edits.append((edit, state))
            state = to
        return edits, state

    return walk


@F.arrow_udf(SUMMARY)
def _summary(parts: pa.Array) -> pa.Array:
    rows = []
    for part in parts:
        symbols = part.values.to_numpy(zero_copy_only=False).astype(np.int64)
        roles = symbols // 4
        pairs = roles[:-1] * 4 + roles[1:]
        illegal = len(pairs) - np.isin(pairs, [a * 4 + b for a, b in LEGAL]).sum()
        rows.append({"costs": product(symbols).ravel().tolist(), "faults": np.bincount(symbols % 4, minlength=4).tolist(), "illegal": int(illegal), "first": int(roles[0]), "last": int(roles[-1])})
    return pa.array(rows, to_arrow_type(SUMMARY))


@F.arrow_udf(JOINED)
def _joined(conversations: pa.Array) -> pa.Array:
    """The cheapest costs after each part of a conversation, and its totals."""
    rows = []
    for parts in conversations.to_pylist():
        after = [list(END)]
        for part in reversed(parts):
            after.append(_times(np.array(part["costs"]).reshape(4, 4), np.array(after[-1])[:, None])[:, 0].tolist())
        faults = np.sum([part["faults"] for part in parts], axis=0).tolist()
        borders = sum((left["last"], right["first"]) not in LEGAL for left, right in zip(parts, parts[1:], strict=False))
        totals = {"blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED], "illegal": borders + sum(part["illegal"] for part in parts)}
        rows.append({"after": after[-2::-1], "cost": after[-1][START]} | totals)
    return pa.array(rows, to_arrow_type(JOINED))


@F.arrow_udf(ArrayType(IntegerType()))
def _exits(parts: pa.Array, after: pa.Array) -> pa.Array:
    """Where a part leads from each of the four states."""
    walks = (unroll(part, costs) for part, costs in zip(parts.to_pylist(), after.to_pylist(), strict=True))
    return pa.array([[walk(state)[1] for state in range(4)] for walk in walks], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(EDITED))
def _edited(parts: pa.Array, after: pa.Array, entry: pa.Array) -> pa.Array:
    rows = [[{"edit": edit, "state": state} for edit, state in unroll(part, costs)(first)[0]] for part, costs, first in zip(parts.to_pylist(), after.to_pylist(), entry.to_pylist(), strict=True)]
    return pa.array(rows, to_arrow_type(ArrayType(EDITED)))


def _ordered_parts(parts: DataFrame, *columns: str) -> DataFrame:
    """One row per conversation with its parts in order; there are at most as many as tasks that sorted the turns."""
    return parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("_part", *columns))).alias("parts"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and its repaired turns.

    Turns are taken by number (null first); those with one number by role, then by a hash of
    the text. A turn's first fault counts: ``blank`` (no character but white space; null text),
    ``duplicate`` (role and text were seen earlier), ``truncated`` (doesn't end in ``.``, ``!``
    or ``?``). Roles are told by their initial; one that is null or unknown fits nowhere.

    The cheapest edits make roles an optional system turn and pairs of user and assistant turns:
    Keep (free), Rerole (3), Delete (4; blank and duplicate turns must go) and Insert an empty
    turn (3); keeping or reroling a truncated turn adds 3. Of equally cheap ways the
    alphabetically first is taken.

    The report holds the conversation's column, ``gaps`` (numbers missing between its turns),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not follow
    each other), ``cost`` and ``audit`` (the edits' initials). The turns hold the conversation's
    column, ``place`` (ascending), ``role`` and ``text``. Conversations without turns don't
    appear in either; null is a conversation like any other. Further columns are left out.
    """
    source = identified(turns).select("_row", F.struct(F.col(conversation).alias("id")).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    core = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    state = F.when(F.col("role").startswith("s"), SYSTEM).when(F.col("role").startswith("u"), USER).when(F.col("role").startswith("a"), ASSISTANT).otherwise(START)
    fault = F.when(core == "", BLANK).when(~F.substring(core, -1, 1).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    said = F.unhex(F.sha2(F.concat(F.coalesce(F.length("role"), F.lit(-1)), F.lit(":"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256))
    light = in_order(source.select("conv", "turn", "role", said.alias("said"), "_row", state.alias("state"), fault.alias("fault")), ["conv", "turn", "role", "said", "_row"], "turns")

    firsts = light.groupBy("conv", "said").agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("first"))
    repeats = (F.col("fault") != BLANK) & F.col("first").isNull()
    symbol = (F.col("state") * 4 + F.when(repeats, DUPLICATE).otherwise(F.col("fault"))).alias("symbol")
    rows = F.array_sort(F.collect_list(F.struct("_at", symbol, "_row")))
    parts = stored(light.join(firsts, "_at", "left").groupBy("conv", "_part").agg(rows.alias("rows")), "parts")

    totals = stored(_ordered_parts(parts.select("conv", "_part", _summary("rows.symbol").alias("s")), "s").select("conv", "parts._part", _joined("parts.s").alias("joined")), "totals")
    after = totals.select("conv", F.inline(F.arrays_zip("_part", "joined.after")).alias("_part", "after"))
    ahead = stored(parts.join(after, ["conv", "_part"]), "costs")
    exits = _ordered_parts(ahead.select("conv", "_part", _exits("rows.symbol", "after").alias("exits")), "exits")
    states = F.aggregate("parts.exits", F.array(F.lit(START)), lambda before, to: F.concat(before, F.array(F.get(to, F.element_at(before, -1)))))
    # one state more than parts: the one that the conversation ends in, next to a null part
    entries = stored(exits.select("conv", F.inline(F.arrays_zip("parts._part", states)).alias("_part", "entry")), "states")
    edited = stored(
        ahead.join(entries, ["conv", "_part"]).select("conv", "_part", F.arrays_zip("rows._at", "rows._row", _edited("rows.symbol", "after", "entry")).cast(EDITS).alias("rows")), "edits"
    )

    # an open pair is completed by inserted turns after the last one
    missing = F.get(F.array(*[F.lit(cost // INSERT) for cost in END]), "end")
    audits = _ordered_parts(edited.select("conv", "_part", F.array_join("rows.edit.edit", "").alias("edits"), F.element_at("rows._at", -1).alias("last")), "edits", "last")
    ends = entries.where("_part is null").select("conv", F.col("entry").alias("end"))
    ended = stored(audits.join(ends, "conv").select("conv", F.concat(F.array_join("parts.edits", ""), F.repeat(F.lit("I"), missing)).alias("audit"), F.element_at("parts.last", -1).alias("last"), "end"), "audits")
    gaps = light.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = totals.join(gaps, "conv").join(ended, "conv").select(F.col("conv.id").alias(conversation), "gaps", "joined.blank", "joined.duplicate", "joined.truncated", "joined.illegal", "joined.cost", "audit")

    def inserted(state: Column, number: Column) -> Column:
        """The roles of ``number`` turns that follow ``state``."""
        return F.slice(F.when(state == USER, F.array(F.lit("assistant"), F.lit("user"), F.lit("assistant"))).otherwise(F.array(F.lit("user"), F.lit("assistant"), F.lit("user"))), 1, number)

    edits = edited.select("conv", F.explode("rows").alias("r")).select("conv", "r._at", "r._row", "r.edit.*").where("edit <> 'D'")
    own = F.right("edit", F.lit(1))
    before = F.length("edit") - 1
    new = F.transform(inserted(F.col("state"), before), lambda name: F.struct(name.alias("role"), F.lit("").alias("text")))
    old = F.struct(F.when(own == "R", F.element_at(inserted(F.col("state"), before + 1), -1)).otherwise(F.col("role")).alias("role"), "text")
    all_of = F.when(own == "D", new).otherwise(F.concat(new, F.array(old)))
    kept = edits.join(source.select("_row", "role", "text"), "_row").select("conv", "_at", F.posexplode(all_of).alias("nth", "turn"))
    closing = ended.select("conv", F.col("last").alias("_at"), F.posexplode(inserted(F.col("end"), missing)).alias("nth", "role"))
    closing = closing.select("conv", "_at", (F.col("nth") + TURNS_PER_ROW - 2).alias("nth"), F.struct("role", F.lit("").alias("text")).alias("turn"))
    repaired = kept.unionByName(closing).select(F.col("conv.id").alias(conversation), (F.col("_at") * TURNS_PER_ROW + F.col("nth")).alias("place"), F.col("turn.role").alias("role"), F.col("turn.text").alias("text"))
    return report, repaired


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 (``sha256``, lowercase hex) of every conversation's ``role:text`` lines, by ``place``.

    A digest needs its lines in order, so a conversation is read by one task, but turn by
    turn: memory doesn't grow with its length.
    """
    lines = turns.select(F.struct(F.col(conversation).alias("id")).alias("conv"), "place", F.concat_ws(":", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("line"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for own, line in zip(batch["conv"], batch["line"], strict=True):
                if digest is not None and own.equals(conv):
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = own, hashlib.sha256()
                digest.update(line.as_buffer())
            yield answer(done, batch.schema)
            schema = batch.schema
        if digest is not None:
            yield answer([(conv, digest.hexdigest())], schema)

    def answer(done: list, schema: pa.Schema) -> pa.RecordBatch:
        kind = schema.field("conv").type
        return pa.RecordBatch.from_arrays([pa.array([conv.as_py() for conv, _ in done], kind), pa.array([digest for _, digest in done], pa.string())], ["conv", "sha256"])

    schema = StructType([lines.schema["conv"], StructField("sha256", StringType())])
    return lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line").mapInArrow(digests, schema).select(F.col("conv.id").alias(conversation), "sha256")
