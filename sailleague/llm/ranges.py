"""Cut rows into ranges of a number that weigh nearly the same, by sampled splitters.

A sample in which a row's chance grows with its weight reaches the driver: a fixed
number of values for each range.  Its quantiles are the splitters.  The ranges are
then weighed exactly, and overfull ones are cut again, so how even they are does
not hang on luck.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLES = 30
ROWS = 1_000_000


@dataclass
class Ranges:
    """Range i holds the values from ``edges[i - 1]`` on and below ``edges[i]``; with the weight and rows of each."""

    edges: np.ndarray
    weights: np.ndarray
    rows: np.ndarray

    def of(self, value: Column) -> Column:
        return range_of(value, self.edges)

    def starts(self, spark: SparkSession) -> DataFrame:
        """One row for each range: the weight and the number of rows in all ranges before it."""
        before = [(i, int(w), int(n)) for i, (w, n) in enumerate(zip(np.cumsum(self.weights) - self.weights, np.cumsum(self.rows) - self.rows))]
        return spark.createDataFrame(before, "range int, weight_before long, rows_before long")


def range_of(value: Column, edges: np.ndarray) -> Column:
    """The number of edges at or below a value."""

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, values.to_numpy(), side="right").astype(np.int32))

    return place(value)


def _quantiles(rows: DataFrame, total: int, parts: int, samples: int) -> np.ndarray:
    """Values that cut the weight of the rows into so many nearly equal parts, by a weighted sample."""
    step = total / (parts * samples)
    drawn = rows.filter(F.rand(11) < F.col("weight") / step).select("value", F.greatest("weight", F.lit(step)).alias("weight")).toArrow()
    values, weights = (drawn.column(c).to_numpy() for c in ("value", "weight"))
    order = np.argsort(values, kind="stable")
    up_to = np.cumsum(weights[order])
    if not len(up_to):
        return np.zeros(0, dtype=np.int64)
    return values[order][np.searchsorted(up_to, up_to[-1] * np.arange(1, parts) / parts)]


def even_ranges(rows: DataFrame, parts: int = 1, samples: int = SAMPLES) -> Ranges:
    """Ranges of ``value`` (long) with nearly equal sums of ``weight`` (long, above 0).

    There are at least ``parts``, and one for each ``ROWS`` rows.  A range weighs
    at most twice its share, unless all of it is one value.
    """
    total, count = rows.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    parts = max(parts, -(-count // ROWS))
    edges = np.unique(_quantiles(rows, total, parts, samples)) if count and parts > 1 else np.zeros(0, dtype=np.int64)
    while True:
        weighed = rows.groupBy(range_of(F.col("value"), edges).alias("range")).agg(
            F.sum("weight").alias("weight"), F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")
        )
        found = weighed.toArrow().to_pandas()
        weights, numbers = np.zeros(len(edges) + 1, dtype=np.int64), np.zeros(len(edges) + 1, dtype=np.int64)
        weights[found["range"]], numbers[found["range"]] = found["weight"], found["n"]
        over = found[(found["weight"] > 2 * total / parts) & (found["least"] < found["most"])]
        if over.empty:
            return Ranges(edges, weights, numbers)
        inside = rows.filter(range_of(F.col("value"), edges).isin([int(i) for i in over["range"]]))
        more = int(over["weight"].sum())
        cuts = _quantiles(inside, more, -(-2 * more * parts // total), samples)
        # The least value on its own makes sure that every overfull range gets smaller.
        edges = np.unique(np.concatenate([edges, cuts, over["least"].to_numpy() + 1]))
