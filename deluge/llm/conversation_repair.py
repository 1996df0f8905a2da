"""Repairing the turns of conversations at the least cost.

A repaired conversation has user and assistant turns in alternation, from a user to an
assistant turn, after at most one system turn; it may also be empty. Each turn is kept, given
the role that fits there, or deleted, and empty turns are inserted where one is missing. The
cheapest edits win, and of equally cheap ones those whose initials come first in ASCII order.

The search goes through a conversation once and remembers, for each role that could stand
last, the cheapest edits so far. These histories share their beginnings as linked nodes.
Two equally cheap ones are compared at their first difference, which hashes and ancestors
at power-of-two distances find in few steps.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.llm.encoding import slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn adds when it isn't deleted.
TRUNCATED_COST = 3

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

ROLES = {"u": "user", "a": "assistant"}
# Initials of the roles that may follow each last one ("": nothing yet).
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles, by their initials, that may stand next to each other.
LEGAL_PAIRS = ("su", "ua", "au")
#: Decided edits are passed on after so many turns, so that long conversations aren't held whole.
SETTLE_EVERY = 256
BATCH_ROWS = 1000
ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "long": pa.int64()}

_PRIME = (1 << 61) - 1


class Edit:
    """The last edit of a history. `up` holds the ancestors 1, 2, 4, ... edits before, as far as these divide depth."""

    __slots__ = ("letter", "depth", "digest", "up")

    def __init__(self, before: Edit | None, letter: str = ""):
        self.letter, self.up = letter, []
        self.depth = before.depth + 1 if before else 0
        self.digest = (before.digest * 257 + ord(letter)) % _PRIME if before else 0
        span = 1
        while before:
            self.up.append(before)
            before = before.up[len(self.up) - 1] if self.depth % (2 * span) == 0 else None
            span *= 2


def _same(a: Edit, b: Edit) -> bool:
    """Whether two histories of one length are equal; equal hashes are verified letter by letter."""
    if a.digest != b.digest:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def _ancestor(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = next(u for u in reversed(edit.up) if u.depth >= depth)
    return edit


def first_difference(a: Edit, b: Edit) -> tuple[Edit, Edit] | None:
    """The first edits in which two histories differ; None if one begins with the other."""
    depth = min(a.depth, b.depth)
    a, b = _ancestor(a, depth), _ancestor(b, depth)
    if _same(a, b):
        return None
    while True:
        further = next(((x, y) for x, y in zip(reversed(a.up), reversed(b.up)) if not _same(x, y)), None)
        if further is None:
            return a, b
        a, b = further


def _common(a: Edit, b: Edit) -> Edit:
    """The last edit that two histories share."""
    at = first_difference(a, b)
    return at[0].up[0] if at else min(a, b, key=lambda e: e.depth)


def earlier(a: Edit, b: Edit) -> bool:
    """Whether history `a` comes before `b` in ASCII order."""
    at = first_difference(a, b)
    return a.depth < b.depth if at is None else at[0].letter < at[1].letter


class Repair:
    """The cheapest edits of one conversation, turn by turn.

    `add` and `finish` return what is decided: (step, edit, fault, turn, role found, role, text).
    """

    def __init__(self):
        self._steps = 0
        self._last = ""  # initial of the last role that was passed on
        self._ends = {"": (0, Edit(None))}  # by the last role's initial: cost and last edit
        self._insert()
        self._waiting, self._seen = deque(), set()

    def _fault(self, role: str, text: str) -> str | None:
        body = text.rstrip(WHITE_SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        again = key in self._seen
        self._seen.add(key)
        return "blank" if not body else "duplicate" if again else None if body.endswith(SENTENCE_ENDS) else "truncated"

    @staticmethod
    def _offer(ends: dict, last: str, cost: int, before: Edit, letter: str) -> bool:
        """Let a history end in `last` if it is cheaper than the known one, or as cheap and earlier."""
        known = ends.get(last)
        if known and known[0] < cost:
            return False
        edit = Edit(before, letter)
        if known and known[0] == cost and not earlier(edit, known[1]):
            return False
        ends[last] = cost, edit
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for last, (cost, edit) in sorted(self._ends.items(), key=lambda e: e[1][0]):
                changed |= self._offer(self._ends, _other(last), cost + COSTS[INSERT], edit, INSERT)

    def add(self, turn: int | None, role: str, text: str) -> list[tuple]:
        fault, ends = self._fault(role, text), {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for last, (cost, edit) in self._ends.items():
            self._offer(ends, last, cost + COSTS[DELETE], edit, DELETE)
            if fault not in ("blank", "duplicate"):
                if role and role[0] in _FOLLOWERS[last]:
                    self._offer(ends, role[0], cost + extra, edit, KEEP)
                self._offer(ends, _other(last), cost + COSTS[REROLE] + extra, edit, REROLE)
        self._ends = ends
        self._insert()
        # What can follow a system turn, or nothing, can follow an assistant turn too, save for
        # a system turn. Histories that can't win any more would keep the others from settling.
        done = ends["a"][0]
        for last, most in (("s", done), ("", done + COSTS[DELETE])):
            if last in ends and ends[last][0] > most:
                del ends[last]
        self._waiting.append((fault, turn, role, text))
        return self._settle() if len(self._waiting) % SETTLE_EVERY == 0 else []

    def _settle(self) -> list[tuple]:
        """Pass on the edits that all histories share and let the histories begin after them."""
        shared, *others = (edit for _, edit in self._ends.values())
        for edit in others:
            shared = _common(shared, edit)
        moved = {shared: Edit(None)}
        for last, (cost, edit) in self._ends.items():
            path = [edit]
            while path[-1] not in moved:
                path.append(path[-1].up[0])
            for i in range(len(path) - 1, 0, -1):
                moved[path[i - 1]] = Edit(moved[path[i]], path[i - 1].letter)
            self._ends[last] = cost, moved[edit]
        return self._passed(shared)

    def _passed(self, edit: Edit) -> list[tuple]:
        letters, out = [], []
        while edit.depth:
            letters.append(edit.letter)
            edit = edit.up[0]
        for letter in reversed(letters):
            fault, turn, found, text = (None, None, None, "") if letter == INSERT else self._waiting.popleft()
            role = found if letter == KEEP else None
            if letter in (REROLE, INSERT):
                role = ROLES[_other(self._last)]
            self._last = role[0] if role else self._last
            self._steps += 1
            out.append((self._steps, letter, fault, turn, found, role, text))
        return out

    def finish(self) -> list[tuple]:
        cost, edit = self._ends["a"]
        if "" in self._ends:
            cheaper, other = self._ends[""][0] - cost, self._ends[""][1]
            if cheaper < 0 or cheaper == 0 and earlier(other, edit):
                edit = other
        return self._passed(edit)


def _other(last: str) -> str:
    """The initial of the role that an inserted turn gets after a turn with `last`."""
    return "a" if last == "u" else "u"


def repaired(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation (turns: conv_id, turn, role, text), edit by edit.

    Returns conv_id, step (from 1), edit (K, R, D or I), fault (`blank`, `duplicate` of an earlier
    role and text, `truncated`: no sentence end; the first that holds), turn, role_found, role and
    text. Rows without a role are deleted; the others, by step, are the repaired conversation.
    All rows of a conversation lie together, by step.

    Turns go by number, those without one first, and then by role and text. Null roles and texts
    count as one space. A null conv_id is an id like any other. Other columns are ignored.
    A conversation passes through one task as a stream, of which turns not yet decided stay in
    memory, beside a digest of every turn.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _streamed(rows, _edits, f"conv_id {kind}, step long, edit string, fault string, turn long, "
                                   "role_found string, role string, text string")


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    key, work = None, None
    for conv_id, turn, role, text in rows:
        if work is None or conv_id != key:
            if work:
                yield from ((key, *edit) for edit in work.finish())
            key, work = conv_id, Repair()
        yield from ((key, *edit) for edit in work.add(turn, role, text))
    if work:
        yield from ((key, *edit) for edit in work.finish())


def _streamed(rows: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each partition's rows, in their order, through a generator."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch, "text"))
        out = change(row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        while some := list(islice(out, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, ARROW_TYPES[k]) for c, k in zip(zip(*some), kinds)], names)

    return rows.mapInArrow(apply, schema)


def _totals(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, edits in groupby(rows, key=itemgetter(0)):
        faults, letters, digest = Counter(), [], hashlib.sha256()
        first = last = before = None
        turns = illegal = cost = written = 0
        for _, _, letter, fault, turn, found, role, text in edits:
            letters.append(letter)
            cost += COSTS[letter] + TRUNCATED_COST * (fault == "truncated" and letter != DELETE)
            if role is not None:
                digest.update(f"{chr(10) * (written > 0)}{role}:{text}".encode())
                written += 1
            if letter == INSERT:
                continue
            faults[fault] += 1
            illegal += before is not None and before + found[:1] not in LEGAL_PAIRS
            before = found[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        yield (conv_id, last - first + 1 - turns if turns else 0, faults["blank"], faults["duplicate"],
               faults["truncated"], illegal, cost, "".join(letters), digest.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair costs.

    Returns one row per conv_id of `conversations`: conv_id, gaps (numbers missing between the
    first and the last turn), blank, duplicate, truncated, illegal (neighbours whose roles don't
    follow each other), cost, audit (the edits' initials) and repaired_sha256 (of the repaired
    turns as `role:text`, one a line). Conversations without turns have zeros and an empty audit.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = _streamed(repaired(turns), _totals, f"found_id {kind}, {', '.join(f'{c} long' for c in counts)}, "
                                                "audit string, repaired_sha256 string")
    ids = conversations.select("conv_id").distinct()
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
