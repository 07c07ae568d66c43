"""Repair of the message structure of conversations, at the least cost.

A well-formed conversation is empty or has an optional system message, then pairs of a user's and
an assistant's message. Faulty ones are mended by deleting messages, changing roles and inserting
empty messages. The cheapest edits come from a table of blocks (the method of the Four Russians):
the costs from a place to the end, one for each state, differ by small amounts only, so there are
few such cost vectors. For each of them and each possible block of messages, the costs before the
block are computed once. A conversation is then read from its end block by block, by lookup. To find
the edits, each block is expanded backward from the costs behind it and followed forward, which
gives the first edits in alphabetical order among equally cheap ones.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits; a truncated message that stays adds one more.
DELETE, CHANGE_ROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Messages of a block.
BLOCK = 4

# States: what the messages so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The only role that an inserted or changed message can have in each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_END = (0, 2 * INSERT, INSERT, 0)
# Symbols: MUST_GO is a message to delete. Others are 1 + 2 * role, and 1 more if truncated; role
# START stands for roles that no conversation keeps.
MUST_GO, SYMBOLS = 0, 9

_WORD = regex.compile(r"[^\x20\x09-\x0D]")
_LEGAL = {"su", "ua", "au"}


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Ways to pass a message in a state, as (edit, cost, state after it), in alphabetical order."""
    out = [("D", DELETE, state)]
    if symbol == MUST_GO:
        return out
    role, extra = (symbol - 1) // 2, TRUNCATED * ((symbol - 1) % 2)
    if role == _NEXT[state] or (role, state) == (SYSTEM, START):
        out.append(("K", extra, role))
    return [*out, ("R", CHANGE_ROLE + extra, _NEXT[state])]


def _costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost to the end from each state before a message, given those after it."""
    costs = [min(cost + after[then] for _, cost, then in _choices(symbol, state)) for state in range(4)]
    for _ in range(2):  # one insertion, then another
        costs = [min(costs[s], INSERT + costs[_NEXT[s]]) for s in range(4)]
    return tuple(costs)


class BlockTables:
    """Cost vectors with their least cost taken off, and how blocks lead from one to another."""

    def __init__(self):
        self.vectors, number, rows = [_END], {_END: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                costs = _costs_before(symbol, vector)
                reduced = tuple(c - min(costs) for c in costs)
                if reduced not in number:
                    number[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                row.append((number[reduced], min(costs)))
            rows.append(row)
        one = np.array(rows, np.int32)
        self.leads, self.adds = one[:, :, 0], one[:, :, 1]
        for _ in range(BLOCK - 1):  # one more symbol in front
            leads = one[self.leads, :, 0].swapaxes(1, 2)
            adds = (self.adds[:, :, None] + one[self.leads, :, 1]).swapaxes(1, 2)
            self.leads, self.adds = leads.reshape(len(rows), -1), adds.reshape(len(rows), -1)

    def repair(self, symbols: list[int]) -> tuple[int, str]:
        """The least cost of a conversation, and the edits' initials (D, I, K, R)."""
        lone = len(symbols) % BLOCK
        blocks = np.array(symbols[lone:], np.int64).reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK)[::-1])
        behind, total, vector = [], 0, 0
        for block in blocks[::-1].tolist():
            behind.append(vector)
            total += int(self.adds[vector, block])
            vector = int(self.leads[vector, block])
        parts = [symbols[i : i + BLOCK] for i in range(lone, len(symbols), BLOCK)]
        costs = self.vectors[vector]
        for symbol in reversed(symbols[:lone]):
            costs = _costs_before(symbol, costs)
        edits, state = [], START
        for part, after in zip([symbols[:lone], *parts], [vector, *reversed(behind)], strict=True):
            state = _trace(part, self.vectors[after], state, edits)
        while _END[state]:
            edits.append("I")
            state = _NEXT[state]
        return total + costs[START], "".join(edits)


def _trace(symbols: list[int], after: tuple[int, ...], state: int, edits: list[str]) -> int:
    """Add a block's first cheapest edits to ``edits``; returns the state behind the block."""
    costs = [after]
    for symbol in reversed(symbols):
        costs.append(_costs_before(symbol, costs[-1]))
    for symbol in symbols:
        now = costs.pop()
        while True:
            ways = [*_choices(symbol, state), ("I", INSERT, _NEXT[state])]
            for edit, cost, then in sorted(ways):
                if now[state] == cost + (now if edit == "I" else costs[-1])[then]:
                    break
            edits.append(edit)
            state = then
            if edit != "I":
                break
    return state


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def repair_messages(roles: list[str | None], texts: list[str | None]) -> dict:
    """Faults, least cost, edits and repaired messages of a conversation in order.

    Each message counts for its first fault: blank, duplicate (an earlier one has its role and text)
    or truncated (its last word character ends no sentence). NULL counts as empty.
    """
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    symbols, seen = [], set()
    roles, texts = [r or "" for r in roles], [t or "" for t in texts]
    for role, text in zip(roles, texts, strict=True):
        last = next(_WORD.finditer(text[::-1]), None)
        fault = "blank" if last is None else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        gone = fault in ("blank", "duplicate")
        symbols.append(MUST_GO if gone else 1 + 2 * _ROLES.get(role[:1], START) + (fault == "truncated"))
    cost, edits = block_tables().repair(symbols)
    messages, state, place = [], START, 0
    for edit in edits:
        if edit in "IR":
            state = _NEXT[state]
            messages.append({"role": ("user", "assistant")[state == ASSISTANT], "text": texts[place] if edit == "R" else ""})
        elif edit == "K":
            state = _ROLES[roles[place][:1]]
            messages.append({"role": roles[place], "text": texts[place]})
        place += edit != "I"
    illegal = sum(a[:1] + b[:1] not in _LEGAL for a, b in pairwise(roles))
    return faults | {"illegal": illegal, "cost": cost, "edits": edits, "messages": messages}


_FOUND = "blank long, duplicate long, truncated long, illegal long, cost long, edits string, messages array<struct<role string, text string>>"
_ARROW = pa.struct(
    [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [("edits", pa.string()), ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repair_conversations(df: DataFrame, conversation: str, turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired ``messages``.

    Messages are taken by turn, NULL first, then by role and text. ``gaps`` counts the turns missing
    between the first and the last, ``illegal`` the neighbours whose roles can't follow one another.
    ``edits`` has a letter for each edit: D(elete), I(nsert), K(eep), R (change role). Other columns
    are left out. A conversation is one value of the result, as a chat model is trained on it, so
    it has to fit one row (2 GB).
    """

    @F.arrow_udf(_FOUND)
    def repaired(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([repair_messages(r.as_py(), t.as_py()) for r, t in zip(roles, texts, strict=True)], _ARROW)

    message = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    grouped = df.groupBy(conversation).agg(F.sort_array(F.collect_list(message)).alias("__messages"))
    turns = F.array_distinct(F.filter("__messages.turn", lambda t: t.isNotNull()))
    gaps = F.when(F.size(turns) > 0, F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)).otherwise(0)
    found = grouped.withColumns({"__gaps": gaps.cast("long"), "__found": repaired("__messages.role", "__messages.text")})
    return found.select(conversation, F.col("__gaps").alias("gaps"), "__found.*")
