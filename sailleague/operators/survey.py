"""Survey answers: appearances that sailors reported themselves.

Survey text is typed by hand: IDs arrive as ``123``, ``123.0``, ``0042`` or
``nan``.  Typing reads integral numbers and turns everything else into NULL;
rows without a sailor or a regatta cannot become appearances and are returned
as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sailleague.functions.labels import integral_number
from sailleague.functions.text import code_key


def coerce_survey_fields(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed survey rows and the rows dropped for a missing sailor or regatta.

    Returns ``(kept, rejects)``; repeated answers stay repeated.
    """
    typed = survey.select(
        integral_number("sailor_ref").alias("sailor_id"),
        integral_number("regatta_ref").alias("regatta_id"),
        "code",
        integral_number("regatta_place", "int").alias("regatta_place"),
        "training",
        "sailor_ref", "regatta_ref",
    )
    ok = F.col("sailor_id").isNotNull() & F.col("regatta_id").isNotNull()
    kept = typed.filter(ok).select("sailor_id", "regatta_id", "code", "regatta_place", "training")
    rejects = typed.filter(~ok).select(
        "sailor_ref", "regatta_ref", "code",
        F.when(F.col("sailor_id").isNull(), "no sailor").otherwise("no regatta").alias("reason"),
    )
    return kept, rejects


def survey_appearances(survey: DataFrame) -> DataFrame:
    """Distinct (sailor, regatta, team) appearances reported in the survey."""
    kept, _ = coerce_survey_fields(survey)
    return kept.select("sailor_id", "regatta_id", code_key("code").alias("code_key")).distinct()
