"""Fingerprint texts so that texts few edits apart have similar fingerprints.

A randomised edit embedding turns edit distance into Hamming distance.  All
texts are walked under the same random bits: at each step the character under
the walk is written down, and a bit that depends on the step and that character
says whether the walk moves on.  After an edit, two walks soon fall into step
again.  A text is walked in one go, so they stay in step up to its end; a walk
that reaches the end begins the text again until three steps for each character
are done.  The random bits repeat after ``BITS`` steps.

The fingerprint samples ``SLOTS`` places of the embedding, each as one of 16
values.  Each slot keeps the place that a random order puts first among those
the text has, so texts of similar length sample the same places.  Likeness is
the share of equal slots.

Near texts are found by banding: runs of slots are join keys, and candidates
that share a band are verified on all slots.  Bands are as wide as they can be
while texts at the asked likeness share one with probability ``RECALL``.

Null texts count as empty ones.  All empty texts have the same fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sailleague.llm.batches import text_column, text_slices
from sailleague.llm.words import U64, mix64

BITS = 1 << 14
LONG = 1 << 13
SLOTS = 256
RECALL = 0.99
_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _stays() -> np.ndarray:
    """For each character code and step, how many steps a walk that comes to the character then takes to leave it."""
    steps, stays = np.arange(BITS), np.empty((256, BITS), dtype=np.uint8)
    for code in range(256):
        moves = np.flatnonzero(mix64(steps.astype(U64) * U64(256) + U64(0x5151 + code)) & U64(1))
        stays[code] = np.append(moves, moves[0] + BITS)[np.searchsorted(moves, steps)] - steps + 1
    return stays


def sampled_places(slots: int = SLOTS, reach: int = 1 << 40) -> np.ndarray:
    """For each slot, the places that come first in its random order when they are reached; padded with ``reach``.

    The order gives places random values and keeps the least so far.  The gap to
    the next smaller value is geometric, so only those places are drawn.
    """
    rows = []
    for slot in range(slots):
        draw = np.random.default_rng([slot, 7])
        place, least, row = 0, draw.random(), []
        while place < reach:
            row.append(place)
            place += int(draw.geometric(max(least, 1e-15)))
            least *= draw.random()
        rows.append(row)
    width = max(map(len, rows)) + 1
    return np.array([r + [reach] * (width - len(r)) for r in rows])


class Embedding:
    def __init__(self):
        self.codes = (mix64(np.arange(0x110000, dtype=U64) + U64(3)) >> U64(40)).astype(np.uint8)
        self.stays = _stays()
        numbers = list(range(BITS))  # equal numbers are one object in all lists
        self.leaves = [[numbers[i] for i in row.tolist()] for row in (np.arange(BITS) + self.stays) % BITS]
        self.places = sampled_places()
        salt = mix64(np.arange(SLOTS, dtype=U64) + U64(99))
        self.digits = _HEX[(mix64(np.arange(256, dtype=U64) ^ salt[:, None]) >> U64(60)).astype(np.int64)]

    def walk(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The characters written at some steps of the walk over a long text."""
        leaves, step, done, last = self.leaves, 0, 0, places.max()
        written = np.zeros(len(places), dtype=np.uint8)
        while done <= last:
            for start in range(0, len(codes), LONG):
                piece = codes[start : start + LONG]
                left = np.array([step, *[step := leaves[code][step] for code in piece.tobytes()]])
                left = done + np.cumsum(np.diff(left) % BITS)
                own = (places >= done) & (places < left[-1])
                written[own] = piece[np.searchsorted(left, places[own], side="right")]
                done = left[-1]
                if done > last:
                    break
        return written

    def walk_all(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The same for many short texts at once, the longest first: one character of each at a time."""
        steps = 3 * sizes  # no walk passes more characters than it has steps
        first = np.cumsum(steps) - steps
        passed = np.concatenate([codes[i : i + n] for i, n in zip(starts, sizes) for _ in range(3)]).astype(np.int32) * BITS
        left = np.repeat((np.arange(len(sizes)) + 1 << 32) - 1, steps)  # a text's number and the step at which the walk leaves the character
        at, step, stays, active = first.copy(), np.arange(len(sizes)) << 32, self.stays.ravel(), len(sizes)
        ends = step + steps
        while active:
            here, now = at[:active], step[:active]
            now += stays[(now & BITS - 1) + passed[here]]
            left[here] = now
            here += 1
            while active and step[active - 1] >= ends[active - 1]:
                active -= 1
        wanted = (np.arange(len(sizes)) << 32)[:, None] + places
        return passed[np.searchsorted(left, wanted.ravel(), side="right")].reshape(wanted.shape) // BITS

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """A string of SLOTS hexadecimal digits for each text."""
        chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        codes = self.codes[points]
        starts = np.cumsum(chars) - chars
        order = np.argsort(-chars, kind="stable")[: np.count_nonzero(chars)]
        places = np.array([row[np.searchsorted(row, 3 * chars[order]) - 1] for row in self.places]).T
        out = np.full((len(texts), SLOTS), _HEX[0])
        slots, long = np.arange(SLOTS), np.count_nonzero(chars > LONG)
        for i, own in zip(order[:long], places):
            out[i] = self.digits[slots, self.walk(codes[starts[i] : starts[i] + chars[i]], own)]
        short = order[long:]
        if len(short):
            out[short] = self.digits[slots, self.walk_all(codes, starts[short], chars[short], places[long:])]
        return pa.array([row.tobytes().decode() for row in out], pa.string())


_embedding: list[Embedding] = []


def add_fingerprints(texts: DataFrame, columns: dict[str, str], key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """The key, the columns to keep, and a fingerprint of each text column under a new name."""
    keep = keep or []
    source = texts.select(key, *keep, *(F.col(c).cast("string") for c in columns))
    schema = T.StructType([*source.schema[: 1 + len(keep)], *(T.StructField(n, T.StringType()) for n in columns.values())])

    def run(batches):
        if not _embedding:
            _embedding.append(Embedding())
        for batch in batches:
            for part in text_slices(batch, 1 + len(keep)):
                made = [_embedding[0].fingerprints(text_column(part, 1 + len(keep) + i)) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*part.columns[: 1 + len(keep)], *made], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def add_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """All columns, and for each new name the share of equal slots of two fingerprints (null where one is null)."""
    at = {name: (rows.columns.index(a), rows.columns.index(b)) for name, (a, b) in pairs.items()}
    schema = T.StructType([*rows.schema, *(T.StructField(n, T.DoubleType()) for n in pairs)])

    def slots(column):
        return np.frombuffer("".join(x or "-" * SLOTS for x in column.to_pylist()).encode(), dtype=np.uint8).reshape(-1, SLOTS)

    def run(batches):
        for batch in batches:
            made = []
            for a, b in at.values():
                missing = pc.or_(pc.is_null(batch.column(a)), pc.is_null(batch.column(b)))
                share = (slots(batch.column(a)) == slots(batch.column(b))).mean(axis=1)
                made.append(pc.if_else(missing, pa.scalar(None, pa.float64()), pa.array(share)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def band_width(least: float) -> int:
    """Slots in a band for a search down to a likeness."""
    return next((w for w in range(SLOTS, 1, -1) if 1 - (1 - least**w) ** (SLOTS // w) >= RECALL), 1)


def find_near(fingerprints: DataFrame, queries: DataFrame, least: float = 0.6, key: str = "doc_id", name: str = "fingerprint") -> DataFrame:
    """Distinct fingerprints near those of the queries: query key, the least key with the fingerprint found, likeness.

    Both sides are joined on bands of slots (see ``band_width``).  Equal fingerprints are one
    entry, so a group of copies costs no more than one text.
    """
    width = band_width(least)
    bands = lambda df: df.withColumn("band", F.explode(F.transform(F.sequence(F.lit(0), F.lit(SLOTS // width - 1)), lambda i: F.struct(i.alias("i"), F.substring(name, i * width + 1, F.lit(width)).alias("v")))))
    entries = fingerprints.filter(F.col(name).isNotNull()).groupBy(name).agg(F.min(key).alias("found"))
    asked = queries.filter(F.col(name).isNotNull()).groupBy(name).agg(F.collect_set(key).alias("keys"))
    pairs = bands(asked).select("band", F.col(name).alias("a"), "keys").join(bands(entries).select("band", F.col(name).alias("b"), "found"), "band")
    near = add_likeness(pairs.groupBy("a", "b").agg(F.first("keys").alias("keys"), F.first("found").alias("found")), {"likeness": ("a", "b")})
    return near.filter(F.col("likeness") >= least).select(F.explode("keys").alias("query"), "found", "likeness").filter("query != found")
