"""Repair of the turn structure of logged conversations.

A conversation should be empty, or an optional system turn followed by pairs of a
user and an assistant turn. A generalised LR parser reads the turns of one that is
not and tries every edit at once: keep, delete or rerole a turn, or insert one. Its
stacks form a graph, as they share what lies beneath; those with an equal top are
merged, and the one with the least (cost, edits) stands for all. The parser sees only
roles and faults, so its memory does not depend on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

#: The LR tables of: conversation = pairs or nothing; pairs = user assistant,
#: or system user assistant, or pairs user assistant. Symbols are initials.
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 4, (3, "a"): 5, (6, "u"): 7, (7, "a"): 8}
_REDUCE = {4: 2, 5: 3, 8: 3}  # symbols that become pairs, in the state 6
_ACCEPT = (0, 6)

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: No stack can win that costs more than the cheapest by this: inserting three turns
#: and deleting one brings any stack to where another one stands.
_HOPELESS = 3 * INSERT + DELETE

#: Edits as the parser writes them, in the order of their initials.
_EDITS = {"D": ("D", None), "I": ("I", "user"), "J": ("I", "assistant"), "K": ("K", None), "R": ("R", "user"), "S": ("R", "assistant")}
_FREEZE = 4096


def _push(stack: tuple, symbol: str) -> tuple | None:
    """The stack, a pair of its top state and what lies beneath, after a symbol."""
    state = _SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    if state in _REDUCE:
        for _ in range(_REDUCE[state]):
            stack = stack[1]
        stack = (6, stack)
    return stack


class Parser:
    """The cheapest edits of one conversation, whose turns are read one by one.

    ``heads`` has, for each top state, cost, rank, edits and stack. Edits are cut off
    at times so that they stay short; the parts cut off are equally long, and their
    rank is their place in order.
    """

    def __init__(self) -> None:
        self.heads = {0: (0, 0, "", (0, None))}
        self.parts: list[tuple] = [()]
        self._insert()

    def _offer(self, heads: dict, cost: int, rank: int, edits: str, stack: tuple | None) -> bool:
        if stack is None:
            return False
        old = heads.get(stack[0])
        if old is not None and old[:3] <= (cost, rank, edits):
            return False
        heads[stack[0]] = (cost, rank, edits, stack)
        return True

    def _insert(self) -> None:
        waiting = list(self.heads.values())
        while waiting:
            cost, rank, edits, stack = waiting.pop()
            for edit, symbol in (("I", "u"), ("J", "a")):
                new = _push(stack, symbol)
                if self._offer(self.heads, cost + INSERT, rank, edits + edit, new):
                    waiting.append(self.heads[new[0]])

    def read(self, initial: str, fault: str | None) -> None:
        heads: dict = {}
        extra = TRUNCATED if fault == "truncated" else 0
        most = min(head[0] for head in self.heads.values()) + _HOPELESS
        for cost, rank, edits, stack in self.heads.values():
            if cost > most:
                continue
            self._offer(heads, cost + DELETE, rank, edits + "D", stack)
            if fault in (None, "truncated"):
                self._offer(heads, cost + KEEP + extra, rank, edits + "K", _push(stack, initial))
                self._offer(heads, cost + REROLE + extra, rank, edits + "R", _push(stack, "u"))
                self._offer(heads, cost + REROLE + extra, rank, edits + "S", _push(stack, "a"))
        self.heads = heads
        self._insert()
        if len(next(iter(self.heads.values()))[2]) > _FREEZE:
            self._freeze()

    def _freeze(self) -> None:
        size = min(len(head[2]) for head in self.heads.values())
        kept = sorted({(rank, edits[:size]) for _, rank, edits, _ in self.heads.values()})
        ranks = {part: i for i, part in enumerate(kept)}
        self.heads = {state: (cost, ranks[rank, edits[:size]], edits[size:], stack) for state, (cost, rank, edits, stack) in self.heads.items()}
        self.parts = [(self.parts[rank], edits) for rank, edits in kept]

    def edits(self) -> str:
        _, rank, edits, _ = min(self.heads[state] for state in _ACCEPT if state in self.heads)
        found, part = [edits], self.parts[rank]
        while part:
            part, edits = part
            found.append(edits)
        return "".join(reversed(found))


def _parse(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation, whose turns come one after the other."""
    names = ["conv_id", "step", "place", "edit", "new_role"]
    now, parser, kind = None, None, None

    def written() -> Iterator[pa.RecordBatch]:
        edits, place = parser.edits(), 0
        for begin in range(0, len(edits), 10_000):
            rows = []
            for step, edit in enumerate(edits[begin : begin + 10_000], begin + 1):
                edit, role = _EDITS[edit]
                place += edit != "I"
                rows.append((step, None if edit == "I" else place, edit, role))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([now] * len(rows), kind), *columns], names)

    for table in tables:
        kind, done = table["conv_id"].type, []
        for conversation, initial, fault in zip(*(table[c].to_pylist() for c in ("conv_id", "initial", "fault")), strict=True):
            if parser is None or conversation != now:
                if parser is not None:
                    done += written()
                now, parser = conversation, Parser()
            parser.read(initial, fault)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if parser is not None:
        yield from written()


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that give each conversation a proper turn structure.

    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text as in an earlier turn) or ``truncated`` (its last character other
    than white space is none of ``.!?``). Keeping a turn (K) costs nothing, a new role
    of user or assistant (R) 1, deleting (D) 2, and an empty turn of user or assistant
    inserted anywhere (I) 5. Blank and duplicate turns must go; a truncated one that
    stays costs 5 more. Of equally cheap edits those come first whose initials are
    least in order. Roles count by their initial: s, u or a.

    Returns one row for each edit: ``conv_id``, ``step`` (from 1), ``edit``, ``cost``,
    ``role`` and ``text`` after it (of deleted turns as they were), and, but for
    inserted turns, ``turn``, ``fault``, ``illegal`` (whether the turn may not follow
    the one before) and ``new_turn`` (whether it is the first with its number). The
    repaired conversation is what isn't deleted, by ``step``.

    Turns follow ``turn`` (NULL first), then role and text. A NULL role or text reads
    as empty; repeated rows are duplicates; rows without a conversation are left out.
    Other columns play no part.
    """
    role_, text_ = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), role_.alias("role"), text_.alias("text"))
    rows = rows.where("conv_id is not null").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    rows = rows.withColumn("copy", F.row_number().over(same)).select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("place"),
        "turn",
        "role",
        "text",
        initial.alias("initial"),
        fault.alias("fault"),
        F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    rows = Scratch(turns.sparkSession, "conversations").save(rows, "turns")

    kind = rows.schema["conv_id"].dataType.simpleString()
    # a given number, as these rows are small but take long: Spark would put them into one task
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = rows.select("conv_id", "place", "initial", "fault").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "place")
    edits = seen.mapInArrow(_parse, f"conv_id {kind}, step long, place long, edit string, new_role string")
    stays = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    price = F.when(F.col("edit") == "K", KEEP).when(F.col("edit") == "R", REROLE).when(F.col("edit") == "D", DELETE).otherwise(INSERT)
    return edits.join(rows, ["conv_id", "place"], "left").select(
        "conv_id",
        "step",
        "edit",
        (price + stays).cast("long").alias("cost"),
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "turn",
        "fault",
        "illegal",
        "new_turn",
    )


def conversation_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (turns with that fault),
    ``cost``, ``audit`` (initials of the edits in order) and ``repaired_sha256`` (of
    the repaired turns as ``role:text``, joined by line feeds).
    """
    steps = F.sort_array(F.collect_list(F.struct("step", "edit", F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("line"))))
    found = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        steps.alias("steps"),
    )
    lines = F.array_join("steps.line", "\n")  # deleted turns have none
    return found.withColumn("audit", F.array_join("steps.edit", "")).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("steps")
