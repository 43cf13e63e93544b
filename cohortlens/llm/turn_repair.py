"""Repairs the structure of conversations: the cheapest edits that leave user and assistant taking turns.

A repaired conversation has an optional system turn first and then pairs of user and assistant. Its
edits are a path through four states (nothing said yet, or who spoke last), found by a Viterbi search.
Each state keeps its best path so far as a leaf of one tree, whose nodes count what refers to
them. What all leaves have in common can change no more and is given out at once, so a task
holds only the part that is still open, however long the conversation. Equally cheap paths are
compared over all of that part; the one whose edits come first in the alphabet wins.

Turns are ordered by number, then role and text; null numbers come first, null roles and texts
count as empty. Copies of a turn are repeats of it. Rows without a conversation id form one
conversation. A role counts by its first letter. Extra columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SPEAKS = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # whose turn a changed or new one is
RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs
# For each state, what a path in another state has to pay more at most, whatever follows. A path that costs
# even more than that can't win.
CATCH_UP = {
    START: {SYSTEM: 12, USER: 7, ASSISTANT: 2},
    SYSTEM: {START: 0, USER: 5, ASSISTANT: 0},
    USER: {START: 5, SYSTEM: 5, ASSISTANT: 5},
    ASSISTANT: {START: 0, SYSTEM: 10, USER: 5},
}
LOOK_AFTER = 16  # turns between two looks at what the paths have in common, at least

SPACE = " \t\n\x0b\x0c\r"
ROWS_AT_ONCE = 1_000
EDITS = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()), ("turn", pa.int64()), ("old_role", pa.string()),
    ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Node:
    """The last edit of a path: (letter, cost, turn, new role). ``refs`` counts the states and later nodes that hold it."""

    __slots__ = ("before", "edit", "refs", "depth")

    def __init__(self, before: Node | None, edit: tuple | None):
        self.before, self.edit, self.refs = before, edit, 0
        self.depth = before.depth + 1 if before else 0


def _hold(node: Node) -> None:
    node.refs += 1
    if node.refs == 1 and node.before:
        node.before.refs += 1


def _drop(node: Node) -> None:
    node.refs -= 1
    while not node.refs and node.before:
        node = node.before
        node.refs -= 1


def _comes_first(a: Node, b: Node) -> bool:
    """Whether the letters of path ``a`` come before those of ``b``, from where the two part."""
    ours, theirs = [], []
    while a is not b:
        if a.depth >= b.depth:
            ours.append(a.edit[0])
            a = a.before
        else:
            theirs.append(b.edit[0])
            b = b.before
    return ours[::-1] < theirs[::-1]


def _better(cost: int, node: Node, old: tuple[int, Node] | None) -> bool:
    return not old or cost < old[0] or cost == old[0] and _comes_first(node, old[1])


class Search:
    """The best path to each state, over the turns of one conversation."""

    def __init__(self):
        self.root = Node(None, None)
        _hold(self.root)
        self.paths = {START: (0, self.root)}
        self.seen, self.look_at = 0, LOOK_AFTER

    def _insert(self) -> None:
        """Let new turns follow the paths, where that is the best way to a state."""
        changed = list(self.paths)
        while changed:
            state = changed.pop()
            cost, before = self.paths[state]
            role = SPEAKS[state]
            to, node = FOLLOWS[state, role[0]], Node(before, ("I", INSERT, None, role))
            old = self.paths.get(to)
            if _better(cost + INSERT, node, old):
                _hold(node)
                self.paths[to] = cost + INSERT, node
                changed.append(to)
                if old:
                    _drop(old[1])

    def take(self, turn: tuple) -> Iterator[tuple]:
        """Go on by a turn (number, role, text, fault); gives the edits that are settled by then."""
        self._insert()
        _, role, _, fault = turn
        more = TRUNCATED if fault == "truncated" else 0
        best: dict[int, tuple[int, Node]] = {}
        for state, (cost, before) in self.paths.items():
            ways = [(state, ("D", DELETE, turn, None))]
            if fault not in ("blank", "duplicate"):
                if to := FOLLOWS.get((state, role[:1])):
                    ways.append((to, ("K", more, turn, role)))
                new = SPEAKS[state]
                ways.append((FOLLOWS[state, new[0]], ("R", more + RE_ROLE, turn, new)))
            for to, edit in ways:
                if _better(cost + edit[1], node := Node(before, edit), best.get(to)):
                    best[to] = cost + edit[1], node
        best = {s: p for s, p in best.items() if all(best[o][0] + extra >= p[0] for o, extra in CATCH_UP[s].items() if o in best)}
        for _, node in best.values():
            _hold(node)
        for _, node in self.paths.values():
            _drop(node)
        self.paths, self.seen = best, self.seen + 1
        if self.seen >= self.look_at:
            yield from self._settled()

    def _open(self, node: Node) -> list[Node]:
        """The nodes from ``node`` back to the root, which is left out."""
        path = []
        while node is not self.root:
            path.append(node)
            node = node.before
        return path

    def _settled(self) -> Iterator[tuple]:
        """The edits that all paths share; they leave the tree."""
        path = self._open(next(iter(self.paths.values()))[1])
        while path and self.root.refs == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root.edit
        self.look_at = self.seen + max(LOOK_AFTER, len(path))

    def finish(self) -> Iterator[tuple]:
        """The edits that were still open: the best way to end with nothing said or with an answer."""
        self._insert()
        best = None
        for cost, node in (self.paths[s] for s in (START, ASSISTANT) if s in self.paths):
            if _better(cost, node, best):
                best = cost, node
        for node in reversed(self._open(best[1])):
            yield node.edit


def edits(turns: Iterable[tuple]) -> Iterator[tuple]:
    """The cheapest edits (letter, cost, turn, new role) for the turns (number, role, text, fault) of a conversation."""
    search = Search()
    for turn in turns:
        yield from search.take(turn)
    yield from search.finish()


def with_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, copies): the different turns of each conversation, with the first fault of each.

    A turn is blank, or a duplicate of an earlier one by role and text, or truncated: it
    ends without a full stop, exclamation or question mark. Copies are counted before anything is compared.
    """
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = F.rtrim("text", F.lit(SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    return turns.withColumn("fault", F.when(said == "", "blank").when(earlier, "duplicate").when(
        ~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def repair(rows: DataFrame) -> DataFrame:
    """The edits of each conversation (conv_id, turn, role, text), in order and together.

    ``edit`` is K (keep), R (change the role), D (delete) or I (insert an empty turn); ``role`` and ``text`` are
    those of the repaired turn, NULL where it is deleted. ``turn``, ``old_role`` and ``fault`` tell of the turn before.
    """

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), itemgetter(0)):
                turns = ((turn, role, text if k == 0 else None, fault if k == 0 or fault == "blank" else "duplicate")
                         for _, turn, role, text, fault, copies in own for k in range(copies))
                for edit, cost, turn, role in edits(turns):
                    number, old_role, text, fault = turn or (None, None, "", None)
                    yield conv_id, edit, cost, number, old_role, fault, role, None if edit == "D" else text

        return _batches(made(), EDITS)

    ordered = with_faults(rows).select("conv_id", "turn", "role", "text", "fault", "copies").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(in_task, _columns(EDITS))


def _columns(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} { {pa.int64(): 'long', pa.int32(): 'int', pa.string(): 'string'}[f.type]}" for f in schema)


def summarise(repaired: DataFrame) -> DataFrame:
    """A row per conversation from the output of ``repair``: faults, cost, all edits, and a digest of the repaired turns."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), itemgetter(0)):
                faults, cost, letters, digest = dict.fromkeys(("blank", "duplicate", "truncated", None), 0), 0, bytearray(), hashlib.sha256()
                first = last = speaker = None
                numbers = illegal = 0
                begun = False
                for _, edit, price, turn, old_role, fault, role, text in own:
                    letters += edit.encode()
                    cost += price
                    faults[fault] += 1
                    if role is not None:
                        digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                        begun = True
                    if edit == "I":
                        continue
                    illegal += speaker is not None and speaker + old_role[:1] not in ("su", "ua", "au")
                    speaker = old_role[:1]
                    if turn is not None and turn != last:
                        first, last, numbers = turn if first is None else first, turn, numbers + 1
                gaps = last - first + 1 - numbers if numbers else 0
                yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, letters.decode(), digest.hexdigest())

        return _batches(made(), REPORT)

    return repaired.mapInArrow(in_task, _columns(REPORT))


def repair_report(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``summarise`` for every conversation in ``conv_ids``; those without rows have nothing to repair."""
    nothing = {c: 0 for c in REPORT.names[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conv_ids.select("conv_id").distinct().join(summarise(repair(rows)), "conv_id", "left").fillna(nothing)
