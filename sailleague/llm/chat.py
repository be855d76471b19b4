"""Format conversations as training text, and read them back.

Each turn becomes one piece of text between control strings that name its role:

    <<SYS>>text<</SYS>>      [INST]text[/INST]      <|reply|>text</s>

and ``[ROLE]role[TEXT]text[/ROLE]`` for any other role.  A conversation is the
pieces of its turns, one after another.  The parser is deterministic: a piece's
first control string names the rule, and the text ends at that rule's closing
string.  It takes no other control string inside a role or text.

Each rendered turn is parsed again and compared with its source.  Where that
fails, the text holds a control string of its own, so a backslash is put behind
the first character of every such string; the parser takes one off again.  So no
text can pass for the start or end of a turn, whichever string it holds.

Turns are ordered by number, those of one number by their formatted text;
repeated rows are turns of their own.  A null role is an empty one, a null text an empty text, and a null
turn number comes first.  Rows without a conversation ID form one conversation.
Only one turn at a time is held in memory, so a conversation can be of any length.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<|reply|>", "</s>"),
}
ANY_ROLE = ("[ROLE]", "[TEXT]", "[/ROLE]")
LEARNED = "assistant"

_controls = [c for pair in [*RULES.values(), ANY_ROLE] for c in pair]
_OWN = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in _controls))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in _controls))


def escape(text: str) -> str:
    """One more backslash in every control string, escaped ones included."""
    return _OWN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _read(written: str) -> str:
    """A role or text as it was before it was written between control strings."""
    if any(c in written for c in _controls):
        raise ValueError("a control string stands unescaped inside a turn")
    return unescape(written)


def render(role: str, text: str) -> str:
    """A turn as written, nothing escaped."""
    if role in RULES:
        return text.join(RULES[role])
    head, middle, end = ANY_ROLE
    return head + role + middle + text + end


def parse(formatted: str, at: int = 0) -> tuple[str, str, int, int, int]:
    """The turn at a place: role, text, where its text starts and ends, where the next turn starts."""
    for role, (start, end) in RULES.items():
        if formatted.startswith(start, at):
            begin = at + len(start)
            break
    else:
        head, middle, end = ANY_ROLE
        if not formatted.startswith(head, at):
            raise ValueError(f"no turn starts at character {at}")
        begin = formatted.index(middle, at)
        role, begin = _read(formatted[at + len(head) : begin]), begin + len(middle)
    stop = formatted.index(end, begin)
    return role, _read(formatted[begin:stop]), begin, stop, stop + len(end)


def format_turn(role: str, text: str) -> str:
    """The turn as text that parses back to exactly this role and text."""
    written = render(role, text)
    for _ in range(2):
        try:
            found = parse(written)
            if found[:2] == (role, text) and found[4] == len(written):
                return written
        except ValueError:
            pass
        written = render(escape(role), escape(text))
    raise ValueError(f"a turn of role {role!r} does not survive formatting")


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Formatted turns: the conversation, the turn, its piece of text, and the characters of it to learn from."""
    rows = turns.select(key, turn, F.coalesce(F.col(role).cast("string"), F.lit("")), F.coalesce(F.col(text).cast("string"), F.lit("")))
    schema = T.StructType([*rows.schema[:2], *T.StructType.fromDDL("formatted string, loss_start int, loss_end int")])

    def run(batches):
        for batch in batches:
            pieces = [format_turn(*x) for x in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            spans = [parse(p)[2:4] if p.startswith(RULES[LEARNED][0]) else (0, 0) for p in pieces]
            columns = [pa.array(pieces, pa.string()), *(pa.array([s[i] for s in spans], pa.int32()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


class _Digest:
    """What is read back of one conversation so far."""

    def __init__(self):
        self.turns, self.chars, self.learned = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        at = 0
        while at < len(formatted):
            role, text, *_, at = parse(formatted, at)
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        text = unescape(formatted[start:end])
        self.loss.update(text.encode())
        self.learned += len(text)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Parse formatted conversations: per conversation its turns and learned text, as counts and digests."""
    rows = formatted.select(key, turn, "formatted", "loss_start", "loss_end").repartition(key).sortWithinPartitions(key, turn, "formatted")
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def table(done):
        columns = list(zip(*[(k, *d.row()) for k, d in done]))
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])], names=schema.fieldNames())

    def run(batches):
        nonlocal kind
        current, digest = None, None
        for batch in batches:
            kind, done = batch.schema.types[0], []
            for k, _, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or k != current:
                    if digest is not None:
                        done.append((current, digest))
                    current, digest = k, _Digest()
                digest.add(*piece)
            if done:
                yield table(done)
        if digest is not None:
            yield table([(current, digest)])

    kind = None
    return rows.mapInArrow(run, schema)
