"""Nearest spellings of roster names that match nobody.

Two names are within ``most`` edits (insertions, deletions, replacements) only if
deleting up to ``most`` characters from each can leave the same text.  So both
sides are joined on what such deletions leave, and each pair that meets is
verified.  The texts left are as selective as the names, so the join stays near
the true pairs however many people share a first name; their number grows with
the square of a name's length, which suits names but not long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sailleague.operators.rosters import match_sailors, normalize_person_names

MOST_EDITS = 2


def texts_left(text: Column, most: int) -> Column:
    """All texts left after deleting up to ``most`` characters, the text itself included."""

    def shortened(t: Column) -> Column:
        # Place 0 deletes nothing.
        return F.transform(F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    left = F.array(text)
    for _ in range(most):
        left = F.array_distinct(F.flatten(F.transform(left, shortened)))
    return left


def near_names(names: DataFrame, listed: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """Pairs of a name and a listed name at most ``most`` edits apart, with their ``distance``.

    Both sides have distinct ``name_key`` values; returns ``name_key``, ``listed_key``, ``distance``.
    """
    left = names.select("name_key", F.explode(texts_left(F.col("name_key"), most)).alias("left"))
    right = listed.select(F.col("name_key").alias("listed_key"), F.explode(texts_left(F.col("name_key"), most)).alias("left"))
    # Texts left are some hundred times as many as names, which size estimates don't
    # see, so neither side may be taken for small enough to broadcast.
    pairs = left.join(right.hint("merge"), "left").select("name_key", "listed_key").distinct()
    return pairs.withColumn("distance", F.levenshtein("name_key", "listed_key", most)).filter(F.col("distance") >= 0)


def suggest_sailor_matches(roster: DataFrame, sailors: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """For every roster name that matches no listed sailor, the listed sailors nearest to it.

    All sailors at a name's smallest distance are returned, namesakes included; a
    name with nobody within ``most`` edits gives one row without a sailor.
    ``n_rows`` counts the roster rows with that name.
    """
    matches = match_sailors(roster, sailors).filter(~F.col("matched") & (F.col("name_key") != ""))
    names = matches.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = normalize_person_names(sailors)
    near = near_names(names, listed.select("name_key").distinct(), most)
    nearest = near.withColumn("least", F.min("distance").over(Window.partitionBy("name_key"))).filter("distance = least")
    people = nearest.join(listed.select(F.col("name_key").alias("listed_key"), "sailor_id"), "listed_key")
    return names.join(people.select("name_key", "sailor_id", "distance"), "name_key", "left").select("name_key", "sailor_id", "distance", "n_rows")
