"""Score the quality of texts with a regularised quadratic discriminant.

Each text becomes a few transformed statistics: its length, repetition of words
and lines, and shares of capitals behind capitals, symbols, digits and punctuation.  Labelled
training texts give a mean and a covariance for each class.  The covariances are
shrunk towards the common one and towards its diagonal, and their Cholesky
factors are kept with the model.  A text's score is the logistic of the
difference between its two log-densities (half the squared Mahalanobis
distances and the log-determinants) plus the log-odds of the classes.

The model is fitted on at most ``TRAINING_ROWS`` labelled texts, chosen by a hash
of their key.  Statistics and scores cover whole texts.  Null texts count as
empty ones, which have statistics and a score like any other.  Where training
rows of one class are missing, every text gets the share of the other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sailleague.llm.batches import annotate_texts, keep_texts, labelled_sample, read_table, remainder, text_column, text_slices
from sailleague.llm.words import LOWER, NOT_BLANK, mix64, span_hashes, text_bytes, word_spans

TRAINING_ROWS = 20_000
SHRINK = 0.1
KEPT_FROM = 0.5

CAPITAL, SMALL, DIGIT, MARK, SYMBOL, SPACE = range(6)
_kinds = np.full(256, SYMBOL)
_kinds[[*range(0x41, 0x5B)]] = CAPITAL
_kinds[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = SMALL
_kinds[[*range(0x30, 0x3A)]] = DIGIT
_kinds[[*b".,;:?'\"()-"]] = MARK
_kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
_LINE = np.ones(256, dtype=bool)
_LINE[0x0A] = False


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each owner."""
    keys, first = np.unique(mix64(hashes ^ mix64(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(owner[first], minlength=n)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Transformed statistics, a row for each text."""
    n = len(texts)
    data, bounds = text_bytes(texts)
    size = np.diff(bounds)
    kinds = np.bincount(np.repeat(np.arange(n) * 6, size) + _kinds[data], minlength=6 * n).reshape(n, 6)
    starts, ends = word_spans(data, bounds, NOT_BLANK)
    words, owner = span_hashes(LOWER[data], starts, ends), np.searchsorted(bounds, starts, side="right") - 1
    count = np.bincount(owner, minlength=n)
    same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    line_starts, line_ends = word_spans(data, bounds, _LINE)
    lines, line_owner = span_hashes(data, line_starts, line_ends), np.searchsorted(bounds, line_starts, side="right") - 1
    line_count = np.bincount(line_owner, minlength=n)
    some = np.maximum(count, 1)
    visible = np.maximum(size - kinds[:, SPACE], 1)
    share = lambda k: np.sqrt(kinds[:, k] / (visible + 10))
    capital = _kinds[data] == CAPITAL
    inner = np.append(0, np.cumsum(capital[1:] & capital[:-1]))
    shouted = inner[np.maximum(bounds[1:] - 1, 0)] - inner[np.minimum(bounds[:-1], len(inner) - 1)] if len(data) else np.zeros(n)
    return np.stack([
        np.log1p(count),
        np.log1p(visible / some),
        np.log((_distinct(words, owner, n) + 1) / (count + 1)) / np.log(count + np.e),
        np.sqrt(np.bincount(owner[1:][same], minlength=n) / some),
        np.sqrt(1 - _distinct(lines, line_owner, n) / np.maximum(line_count, 1)),
        np.sqrt(np.maximum(shouted, 0) / (visible + 10)),
        share(SYMBOL),
        share(DIGIT),
        share(MARK),
    ], axis=1)


@dataclass
class Discriminant:
    """Class means, Cholesky factors (of the covariances' inverses) and log-normalisers; or only a share."""

    share: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    constants: np.ndarray | None = None

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.means is None:
            return np.full(len(rows), self.share)
        density = [c - 0.5 * (((rows - m) @ f) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -50, 50)))


def discriminant(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrink: float = SHRINK) -> Discriminant:
    """Fit from each class's number of rows, sums and sums of outer products."""
    share = counts[1] / counts.sum() if counts.sum() else 1.0
    if counts.min() < 2:
        return Discriminant(share)
    means = sums / counts[:, None]
    spread = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    common = spread.sum(axis=0) / counts.sum()
    target = 0.5 * common + 0.5 * np.diag(np.diag(common)) + 1e-4 * np.eye(len(common))
    factors, constants = [], []
    for k in (0, 1):
        weight = max(shrink, min(1, 2 * len(common) / counts[k]))
        lower = np.linalg.cholesky((1 - weight) * spread[k] / counts[k] + weight * target)
        factors.append(np.linalg.inv(lower).T)
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(share, means, np.array(factors), np.array(constants))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", label: str = "quality") -> Discriminant:
    """Fit on labelled rows outside the held-out third; each task sends one row of sums for each class."""

    def run(batches):
        counts, sums, squares = np.zeros(2), 0, 0
        for batch in batches:
            for part in text_slices(batch, 0):
                x = text_statistics(text_column(part, 0))
                y = part.column(1).to_numpy() == np.arange(2)[:, None]
                counts += y.sum(axis=1)
                sums = sums + y @ x
                squares = squares + np.stack([x[k].T @ x[k] for k in y])
        if counts.any():
            flat = np.concatenate([counts, np.ravel(sums), np.ravel(squares)])
            yield pa.RecordBatch.from_arrays([pa.array([flat], pa.list_(pa.float64()))], names=["sums"])

    sample = labelled_sample(docs, labels, label, remainder(key, 3) != 1, rows, key, text)
    parts = sample.mapInArrow(run, "sums array<double>").collect()
    if not parts:
        return Discriminant(1.0)
    total = np.sum([p["sums"] for p in parts], axis=0)
    k = text_statistics(pa.array([""])).shape[1]
    return discriminant(total[:2], total[2 : 2 + 2 * k].reshape(2, k), total[2 + 2 * k :].reshape(2, k, k))


def score_quality(docs: DataFrame, model: Discriminant, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the key, whether it was held out of training, its score and the predicted label."""

    def annotate(texts: pa.Array):
        score = model.score(text_statistics(texts))
        return {"score": score, "predicted": (score >= KEPT_FROM).astype(np.int32)}

    found = annotate_texts(docs, annotate, "score double, predicted int", key, text, {"held_out": remainder(key, 3) == 1})
    return found.select(key, "held_out", "score", "predicted")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns as they are, whose predicted label is 1."""
    model = fit_quality(docs, labels)
    return keep_texts(docs, lambda texts: model.score(text_statistics(texts)) >= KEPT_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
