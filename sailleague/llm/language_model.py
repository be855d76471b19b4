"""Score texts with a Katz backoff word-pair model.

The probability of a word behind another is its discounted count, where the pair
occurs in the training texts, and otherwise the word's own probability times the
backoff weight of the word before it.  The latter is discounted in the same way;
what that leaves over belongs to all unknown words together.

* Counts up to ``DISCOUNTED`` are discounted by Good-Turing, from how many pairs
  (or words) occur once, twice and so on, smoothed.  Higher counts lose a hundredth, so
  that every word leaves something over for successors not seen yet.
* A backoff weight is the probability its word's known successors leave over,
  divided by the probability the lower model gives to all other words.  So the
  probabilities behind each word add up to one exactly.

A text is its words (A-Z lower-cased), then one end.  Counts are taken over all
training texts and kept in tables by range of hashed key; blocks of documents
look up their own words and pairs there (see ``packed``).

Null texts count as empty ones, which are just an end.  With no training text,
every token has probability one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sailleague.llm.batches import read_table, remainder, text_column, text_slices
from sailleague.llm.packed import by_block, joined, pack, rows_of, sum_by_key, unpack, write_table
from sailleague.llm.words import NOT_BLANK, U64, mix64, split_words

DISCOUNTED = 5
# How the number of entries falls with their count, where too few are known to tell, and at least.
STEEP, LEAST_STEEP = -2.0, -1.1
BLOCK_TOKENS = 1_000_000
START, END = U64(1), U64(2)


@dataclass
class Discounts:
    """Discount factors of one table, its occurrences, its distinct entries, and what discounting leaves over."""

    total: float
    distinct: int
    factors: np.ndarray
    left: float

    def apply(self, counts: np.ndarray) -> np.ndarray:
        low = counts <= DISCOUNTED
        return np.where(low, counts * self.factors[np.where(low, counts, 0).astype(np.int64)], counts - 0.01)


def good_turing(numbers: np.ndarray, up_to: int = DISCOUNTED) -> np.ndarray:
    """Katz's factors for counts 0 to ``up_to``, from the numbers of entries that occur 0, 1, 2, ... times.

    Good-Turing needs numbers that fall evenly.  So they are smoothed first: a line is
    fitted to their logarithms over that of the count (numbers of 0 aside).  It falls
    by more than 1, which keeps every factor between 0 and 1.
    """
    counts = np.arange(1, up_to + 2)
    some = numbers[counts] > 0
    slope = np.polyfit(np.log(counts[some]), np.log(numbers[counts][some]), 1)[0] if some.sum() > 1 else STEEP
    smooth = counts ** min(slope, LEAST_STEEP)
    r, over = counts[:-1], (up_to + 1) * smooth[-1]
    factors = ((r + 1) * smooth[1:] / (r * smooth[:-1]) - over) / (1 - over)
    return np.concatenate(([0.0], factors))


def _token_blocks(docs: DataFrame, key: str, text: str, training: Column, tokens: int) -> DataFrame:
    """Documents in blocks: keys, held-out marks, sizes, the distinct words, and each token's place among them."""
    rows = docs.select(F.col(key), F.coalesce(~training, F.lit(False)).alias("held_out"), F.col(text).cast("string"))
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(rows.schema[0].dataType)), T.StructField("held_out", T.ArrayType(T.BooleanType())),
        *T.StructType.fromDDL("sizes binary, words binary, tokens binary"),
    ])

    def row(parts, block):
        keys = pa.concat_arrays([p[0] for p in parts])
        held = pa.concat_arrays([p[1] for p in parts])
        sizes = np.concatenate([p[2] for p in parts])
        words, tokens = np.unique(np.concatenate([np.array([START, END]), *(p[3] for p in parts)]), return_inverse=True)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), x) for x in (keys, held)]
        packed = [pa.array([x], pa.binary()) for x in (pack(sizes), pack(words, True), pack(tokens[2:].astype(np.int32)))]
        return pa.RecordBatch.from_arrays([pa.array([block]), *lists, *packed], names=schema.fieldNames())

    def run(batches):
        from pyspark import TaskContext

        block, held, parts = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for part in text_slices(batch, 2):
                found = split_words(text_column(part, 2), NOT_BLANK)
                ends = found.offsets[1:]
                hashes = np.insert(found.hashes, ends, END)
                parts.append((part.column(0), part.column(1), found.counts() + 1, hashes))
                held += len(hashes)
                if held >= tokens:
                    yield row(parts, block)
                    block, held, parts = block + 1, 0, []
        if parts:
            yield row(parts, block)

    return write_table(rows.mapInArrow(run, schema), "lm-tokens")


@dataclass
class _Block:
    """A block's tokens and the words before them, as places among its words; and its distinct pairs."""

    words: np.ndarray
    tokens: np.ndarray
    before: np.ndarray
    owner: np.ndarray
    trained: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    pair: np.ndarray


def _read_block(held_out: list[bool], sizes: bytes, words: bytes, tokens: bytes) -> _Block:
    size, words, tokens = unpack(sizes, np.int64), unpack(words, U64, True), unpack(tokens, np.int32)
    before = np.roll(tokens, 1)
    before[np.cumsum(size) - size] = np.searchsorted(words, START)
    owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
    hashes = mix64(words[before] * U64(0x9E3779B97F4A7C15) + words[tokens])
    pairs, first, pair = np.unique(hashes, return_index=True, return_inverse=True)
    return _Block(words, tokens, before, owner, ~np.array(held_out, dtype=bool)[owner], pairs, first.astype(np.int32), pair.astype(np.int32))


def _count_own(blocks: DataFrame, name: str, pairs: bool) -> DataFrame:
    """Totals of each block's words or pairs over all training texts."""

    def read(batches):
        for batch in batches:
            for number, *row in rows_of(batch):
                b = _read_block(*row)
                keys, at = (b.pairs, b.pair) if pairs else (b.words, b.tokens)
                yield number, keys, np.bincount(at[b.trained], minlength=len(keys)).astype(float)[:, None]

    return sum_by_key(blocks.select("block", "held_out", "sizes", "words", "tokens"), name, read=read)


def _discounts(totals: DataFrame) -> Discounts:
    """Total, distinct entries and discount factors of a written table; a few numbers from each task reach the driver."""

    def run(batches):
        numbers, total = np.zeros(DISCOUNTED + 3), 0.0
        for batch in batches:
            for totals, marks in rows_of(batch):
                counts, first = joined([{"totals": totals, "first": marks}])
                counts = counts[first]
                total += counts.sum()
                numbers += np.bincount(np.minimum(counts, DISCOUNTED + 2).astype(np.int64), minlength=len(numbers))
        yield pa.RecordBatch.from_arrays([pa.array([[total, *numbers]], pa.list_(pa.float64()))], names=["sums"])

    parts = [r["sums"] for r in totals.select("totals", "first").mapInArrow(run, "sums array<double>").collect()]
    total, *numbers = np.sum(parts, axis=0) if parts else np.zeros(DISCOUNTED + 4)
    numbers, r = np.array(numbers), np.arange(DISCOUNTED + 1)
    factors = good_turing(numbers)
    left = (numbers[: len(r)] * r * (1 - factors)).sum() + 0.01 * numbers[len(r) :].sum()
    return Discounts(total, int(numbers.sum()), factors, left)


def _word_probabilities(counts: np.ndarray, words: Discounts) -> np.ndarray:
    """Probabilities of words by count; a count of 0 stands for all unknown words together."""
    if not words.total:
        return np.ones(len(counts))
    return np.where(counts > 0, words.apply(counts), words.left) / words.total


def _partial_scores(rows: DataFrame, words: Discounts, pairs: Discounts, starts: int) -> DataFrame:
    """Per block: its documents' scores without backoff weights, and what those need.

    For each word before others: its training count, the discounted counts and the
    word probabilities of the successors marked in this block, and how often each
    document backs off behind it.  Only words behind which some document backs off are
    asked for, as most blocks know far more successors than they miss.
    """
    packed = "tokens known base partial backoff_doc backoff_word backoff_times behind keys values asked".split()
    schema = T.StructType([*rows.schema[:3], *(T.StructField(c, T.BinaryType()) for c in packed)])

    def run(batches):
        for batch in batches:
            for number, keys, held_out, *row, word_parts, pair_parts in rows_of(batch):
                b = _read_block(held_out, *row)
                (count, _), (pair_count, mine) = joined(word_parts), joined(pair_parts)
                below = _word_probabilities(count, words)
                behind = count.copy()
                behind[np.searchsorted(b.words, START)] = starts
                before, after = b.before[b.first[mine]], b.tokens[b.first[mine]]
                kept = np.bincount(before, weights=pairs.apply(pair_count[mine]), minlength=len(b.words))
                lower = np.bincount(before, weights=below[after], minlength=len(b.words))
                seen = (pair_count > 0)[b.pair]
                chance = np.where(seen, pairs.apply(pair_count)[b.pair] / np.maximum(behind, 1)[b.before], below[b.tokens])
                back = ~seen & (behind[b.before] > 0)
                asked = np.unique(b.before[back])
                used = np.union1d(asked, before)
                base = np.log10((count + 0.5) / (words.total + 0.5 * (words.distinct + 1)))
                sums = [np.bincount(b.owner, weights=x, minlength=len(keys)) for x in (np.ones(len(b.tokens)), count[b.tokens] > 0, base[b.tokens], np.log10(chance))]
                (doc, word), times = np.unique(np.stack([b.owner[back], np.searchsorted(asked, b.before[back])]), axis=1, return_counts=True)
                binary = [*map(pack, (*sums, doc, word, times, behind[asked])), pack(b.words[used], True), pack(np.stack([kept[used], lower[used]], axis=1).ravel()), np.isin(used, asked).tobytes()]
                columns = [pa.array([number]), pa.array([keys], batch.schema.types[1]), pa.array([held_out]), *(pa.array([x], pa.binary()) for x in binary)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per document: whether it was held out, its tokens, those known, and its log10 probability.

    ``base_score`` is that under the word counts alone, half a count added to
    each word and to the unknown one.  Documents for which ``training`` is null
    are used for training.
    """
    blocks = _token_blocks(docs, key, text, training, block_tokens)
    word_totals = _count_own(blocks, "lm-words", False)
    pair_totals = _count_own(blocks, "lm-pairs", True)
    words, pairs = _discounts(word_totals), _discounts(pair_totals)
    starts = blocks.select(F.explode("held_out").alias("held_out")).filter("NOT held_out").count()
    rows = blocks.join(by_block(word_totals, "word_parts"), "block").join(by_block(pair_totals, "pair_parts"), "block")
    partial = write_table(_partial_scores(rows, words, pairs, starts), "lm-partial")
    sums = sum_by_key(partial, "lm-backoff", width=2)
    found = partial.drop("keys", "values", "asked").join(by_block(sums, "parts"), "block", "left")
    schema = T.StructType([T.StructField(key, blocks.schema["docs"].dataType.elementType), *T.StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])

    def run(batches):
        for batch in batches:
            for _, keys, held_out, *packed, parts in rows_of(batch):
                tokens, known, base, partial = (unpack(x, np.float64) for x in packed[:4])
                doc, word, times = (unpack(x, np.int64) for x in packed[4:7])
                behind = unpack(packed[7], np.float64)
                kept, lower = joined(parts, 2)[0].reshape(-1, 2).T
                weight = np.log10((1 - kept / np.maximum(behind, 1)) / (1 - lower))
                score = partial + np.bincount(doc, weights=times * weight[word], minlength=len(keys))
                numbers = [tokens.astype(np.int64), known.astype(np.int64), np.full(len(keys), int(words.total)), base, score]
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[1].value_type), pa.array(held_out), *map(pa.array, numbers)], names=schema.fieldNames())

    return found.mapInArrow(run, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them."""
    return score_texts(read_table(spark, folder, "documents"), remainder("doc_id", 5) != 1)
