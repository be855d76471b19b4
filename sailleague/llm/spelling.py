"""Group spelling variants: lead each rare word to a far more frequent one that is one edit away.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Near words are found without comparing all words:

1. Letters are hashed to ``SYMBOLS`` symbols, which reduces words to strings over a
   small alphabet.  One edit of a word is at most one edit of its reduced form.
2. Each distinct reduced word gets its whole neighbourhood, that is all strings one
   edit away over the small alphabet, and itself.  It stays short, since the
   alphabet is.
3. The neighbourhoods are joined with the reduced vocabulary, reduced words are
   replaced by the words behind them, and each pair is verified on these.

A word's form is its most frequent near word, if that occurs ``TIMES`` times as
often; its root is where the forms lead in the end.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
Null texts have none.  A text's words are counted over all of it, a very long one in
pieces that end between words.  Rows that repeat a key count each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sailleague.llm.batches import read_table
from sailleague.llm.packed import write_table

SYMBOLS = 8
LEAST_LETTERS = 6
LEAST_TIMES = 5
TIMES = 5
TYPO_EVERY = 199
PIECE = 2_000_000
HELD_WORDS = 200_000

_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
# Latin-1 has one byte for each of these letters; A-Z become lower case and all else a blank.
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


def _words(text: str) -> Iterator[list[bytes]]:
    """The words of a text in Latin-1, in pieces of bounded size."""
    start = 0
    while start < len(text):
        end = start + PIECE
        piece = text[start:end].encode("latin-1", "replace").translate(_LOWERED)
        if end < len(text):
            cut = piece.rfind(b" ") + 1
            while not cut:  # one word fills the piece: take more
                end += PIECE
                piece = text[start:end].encode("latin-1", "replace").translate(_LOWERED)
                cut = piece.rfind(b" ") + 1 or (len(piece) if end >= len(text) else 0)
            if end < len(text):
                piece, end = piece[:cut], start + cut
        yield piece.split()
        start = end


def with_typos(key: object, words: Counter, every: int) -> Iterator[tuple[bytes, int]]:
    """Words with their counts; the CRC-32 of key and word decides which lose a letter, one in ``every``."""
    prefix = crc32(f"{key}:".encode())
    for word, n in words.items():
        h = crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)
        if h % every == 0:
            at = h % len(word)
            word = word[:at] + word[at + 1 :]
        yield word, n


def count_words(
    docs: DataFrame, key: str = "doc_id", text: str = "text", letters: int = LEAST_LETTERS, times: int = LEAST_TIMES, typo_every: int | None = None
) -> DataFrame:
    """``word`` and ``n`` for all words that are long and frequent enough, with ``typo_every`` after ``with_typos``."""

    def flush(counts):
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches):
        counts = Counter()
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1)):
                own = Counter()
                for piece in _words(value.as_py() or ""):
                    own.update(piece)
                for word, n in with_typos(name.as_py(), own, typo_every) if typo_every else own.items():
                    if len(word) >= letters:
                        counts[word] += n
                if len(counts) >= HELD_WORDS:
                    yield flush(counts)
                    counts = Counter()
        yield flush(counts)

    found = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= times)


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word with each letter replaced by one of the first letters of the alphabet."""
    return F.translate(word, "".join(map(chr, _LETTERS)), "".join(chr(ord("a") + code % symbols) for code in _LETTERS))


def neighbourhood(word: Column, symbols: int = SYMBOLS) -> Column:
    """All strings over the small alphabet at most one edit away."""
    alphabet = F.array(*(F.lit(chr(ord("a") + i)) for i in range(symbols)))
    places = F.sequence(F.lit(1), F.length(word))
    before = lambda i: F.substring(word, F.lit(1), i - 1)
    after = lambda i: F.substring(word, i, F.length(word))
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i + 1)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(alphabet, lambda s: F.concat(before(i), s, after(i + 1)))))
    inserted = F.flatten(F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.transform(alphabet, lambda s: F.concat(before(i), s, after(i)))))
    return F.array_distinct(F.concat(F.array(word), deleted, replaced, inserted))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Ordered pairs of distinct words (``word``, ``near``) one edit apart, with ``near_n``; ``words`` has each word once, with ``n``."""
    spelled = words.select("word", "n", reduced(F.col("word"), symbols).alias("short"))
    shorts = spelled.select("short").distinct()
    around = shorts.select("short", F.explode(neighbourhood(F.col("short"), symbols)).alias("other"))
    met = around.join(shorts.select(F.col("short").alias("other")), "other")
    others = spelled.select(F.col("short").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.join(spelled.select("short", "word"), "short").join(others, "other")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where the links from ``word`` to ``form`` lead; each round doubles the links followed.

    A form is more frequent than its word, so there are no circles.
    """
    roots = write_table(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = write_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = found.select("word", "root")
        if found.filter("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, times: int = TIMES, symbols: int = SYMBOLS) -> DataFrame:
    """Per word of ``words`` (``word``, ``n``): form, root, n, number of near words, and the form's n."""
    words = write_table(words, "words")
    # The greatest count first, then the least word in code-point order.
    best = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n")
    )
    found = write_table(found, "forms")
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which lose a letter first so that there are misspellings to find."""
    return group_spellings(count_words(read_table(spark, folder, "documents"), typo_every=TYPO_EVERY))
