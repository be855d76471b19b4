"""Count the BPE tokens of texts with finite-state transducers.

Two deterministic transducers are compiled from the vocabulary:

* The *splitter* reads character classes and marks where pieces begin.  All
  texts of a batch are cut into chunks of equal length.  For each chunk and
  every possible state before it, the state after it is computed, for all
  chunks at once.  These state maps are composed by a parallel prefix scan,
  which gives each chunk its true first state; a second run then marks the
  pieces.
* The *counter* reads the bytes of a piece.  The last token of a prefix's
  encoding is the longest vocabulary string at its end that may stand behind
  the last token before it.  So each transition knows by how many the number of
  tokens changes, and a piece's count is their sum.  States are compiled when
  first reached, and each distinct piece of a batch is read once.

Added tokens in a text count as one and cut it, as in encoding.  Null texts are
counted as empty ones, and repeated rows are all returned.  A long piece without
breaks needs no more states than short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from sailleague.llm.batches import annotate_texts, read_table
from sailleague.llm.bpe import ByteBpe, read_definition
from sailleague.llm.words import U64, mix64, position_values

OVER = 512
CHUNK = 256
KEPT_STATES = 200_000
KEPT_COUNTS = 400_000

# Character classes.  The letters that can follow an apostrophe in a contraction have their own.
SPACE, BLANK, NUMBER, LETTER, OTHER, QUOTE, SINGLE, R, V, L, E, END = range(12)
# States: what the text before ends with.  A blank run is told by its last character and whether it is longer than one.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK, AT_QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(12)
# Where pieces begin, as seen when a character is read: there, one before, or two before.
HERE, ONE_BACK, TWO_BACK = 1, 2, 4


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and piece starts for each (state, class)."""
    step, marks = np.zeros((12, 12), np.uint8), np.zeros((12, 12), np.uint8)
    letters = {LETTER, SINGLE, R, V, L, E}
    for state in range(12):
        for kind in range(12):
            if kind in (SPACE, BLANK):
                if state in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK):
                    to, at = (MORE_SPACE if kind == SPACE else MORE_BLANK), 0
                else:
                    to, at = (ONE_SPACE if kind == SPACE else ONE_BLANK), HERE
            elif kind == END:
                to, at = START, HERE
            else:
                run = IN_LETTERS if kind in letters else IN_NUMBERS if kind == NUMBER else IN_OTHER
                to, at = run, HERE
                if state == run or (state == AT_QUOTE and run == IN_OTHER):
                    at = 0
                elif state in (ONE_SPACE, MORE_SPACE):  # a last space belongs to what follows
                    at = ONE_BACK if state == MORE_SPACE else 0
                elif state == MORE_BLANK:  # any other last blank stands alone
                    at = ONE_BACK | HERE
                elif state in (QUOTE_R, QUOTE_V, QUOTE_L):
                    whole = kind == (L if state == QUOTE_L else E)
                    to, at = (START, 0) if whole else (run, ONE_BACK | (0 if run == IN_LETTERS else HERE))
                elif state == AT_QUOTE and kind == SINGLE:
                    to, at = START, 0
                elif state == AT_QUOTE and kind in (R, V, L):
                    to, at = {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
                if kind == QUOTE and at & HERE:
                    to = AT_QUOTE
            if kind in (SPACE, BLANK, END) and state in (QUOTE_R, QUOTE_V, QUOTE_L):
                at |= ONE_BACK
            step[state, kind], marks[state, kind] = to, at
    return step, marks


def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for found in regex.finditer(pattern, every):
            table[[ord(c) for c in found[0]]] = kind
    for text, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", SINGLE), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in text]] = kind
    return table


def piece_starts(kinds: np.ndarray, step: np.ndarray, marks: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Where pieces begin in a row of classes that ends with END."""
    n = -(-len(kinds) // chunk)
    padded = np.full(n * chunk, END, np.uint8)
    padded[: len(kinds)] = kinds
    columns = np.ascontiguousarray(padded.reshape(n, chunk).T)
    flat = step.ravel()
    maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None], n, axis=1)
    for column in columns:
        maps = flat[maps * np.uint8(12) + column]
    # After the scan, map i leads from the state before the first chunk to that after chunk i.
    reach = 1
    while reach < n:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    state = np.concatenate(([np.uint8(START)], maps[START, :-1]))
    found = np.empty_like(columns)
    at = marks.ravel()
    for i, column in enumerate(columns):
        move = state * np.uint8(12) + column
        found[i] = at[move]
        state = flat[move]
    found = found.T.ravel()[: len(kinds)]
    starts = (found & HERE).astype(bool)
    starts[:-1] |= (found[1:] & ONE_BACK).astype(bool)
    return np.flatnonzero(starts)


class Counter:
    """The counting transducer.

    Later steps can only read the starts from which a vocabulary string may still
    grow.  So a state holds the bytes since the earliest such start and, for each of
    them, its distance, the last token before it and the tokens counted since.
    """

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.growing = {string[:n] for string in bpe.ids for n in range(1, len(string))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.next: dict[int, tuple[int, int]] = {}  # by state and byte: next state, change of the number of tokens
        self.held: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self._number((b"", ((0, -1, 0),)))

    def _number(self, held: tuple) -> int:
        if held not in self.numbers:
            self.numbers[held] = len(self.held)
            self.held.append(held)
        return self.numbers[held]

    def adjoin(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: their joint bytes encode to just them."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_COUNTS:
                self.pairs.clear()
            strings = self.bpe.strings
            known = self.pairs[left, right] = self.bpe.merge(strings[left] + strings[right]) == [left, right]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        tail, starts = held = self.held[state]
        if len(self.held) > KEPT_STATES:
            self.reset()
            state = self._number(held)
        tail += bytes([byte])
        for back, last, since in starts:
            token = self.bpe.ids.get(tail[len(tail) - back - 1 :])
            if token is not None and (last < 0 or self.adjoin(last, token)):
                break
        more = 1 - since
        live = [(back + 1, last, since + more) for back, last, since in starts if tail[len(tail) - back - 1 :] in self.growing]
        live.append((0, token, 0))
        found = self.next[state << 8 | byte] = self._number((tail[len(tail) - live[0][0] :], tuple(live))), more
        return found

    def count(self, piece: bytes) -> int:
        state = tokens = 0
        for byte in piece:
            state, more = self.next.get(state << 8 | byte) or self._compile(state, byte)
            tokens += more
        return tokens


class TokenCounter:
    """Token counts of many texts at once."""

    def __init__(self, definition: str):
        self.bpe = ByteBpe(definition)
        self.counter = Counter(self.bpe)
        self.classes = character_classes()
        self.step, self.marks = splitter()
        self.values = mix64(np.arange(1, 0x110001, dtype=U64) * U64(0x9E3779B97F4A7C15))
        self.known: dict[int, int] = {}

    def _count_pieces(self, texts: list[str]) -> np.ndarray:
        points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
        ends = np.cumsum(sizes) - 1
        kinds = self.classes[points]
        kinds[ends] = END
        starts = piece_starts(kinds, self.step, self.marks)
        stops = np.append(starts[1:], len(points))
        place = np.arange(len(points)) - np.repeat(starts, stops - starts)
        values = self.values[points] * position_values(int(place.max()) + 1)[place]
        hashes = np.add.reduceat(values, starts)
        hashes[kinds[starts] == END] = 0
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > 2 * KEPT_COUNTS:
            self.known.clear()
        counts = np.empty(len(distinct), dtype=np.int64)
        known = self.known
        known[0] = 0
        for i, key in enumerate(distinct.tolist()):
            n = known.get(key)
            if n is None:
                at = first[i]
                piece = points[starts[at] : stops[at]].tobytes().decode("utf-32-le")
                n = known[key] = self.counter.count(piece.encode())
            counts[i] = n
        owner = np.searchsorted(ends, starts)
        return np.bincount(owner, weights=counts[back], minlength=len(texts)).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        values = texts.to_pylist()
        marked = np.zeros(len(texts), dtype=bool)
        for token in self.bpe.added:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._count_pieces(values)
        parts = [self.bpe.cut.split(t) if m else [t] for t, m in zip(values, marked)]
        counts = self._count_pieces([x for p in parts for x in p[::2]])
        sizes = np.array([len(p[::2]) for p in parts])
        return np.add.reduceat(counts, np.cumsum(sizes) - sizes) + sizes - 1


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, path: str | None = None, over: int = OVER, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens, and whether they are more than ``over``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def annotate(texts: pa.Array):
        name = hash(shared.value)
        if name not in _counters:
            _counters[name] = TokenCounter(shared.value)
        n = _counters[name].count(texts)
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": n, "over_limit": n > over}

    return annotate_texts(docs, annotate, "n_bytes long, n_tokens long, over_limit boolean", key, text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the default vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"))
