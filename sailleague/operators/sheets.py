"""Result sheets in long form: column roles, per-sheet facts and counted sheets.

A result sheet is a CSV file with one row per team and one column per race.
Sheets differ in width and header spelling, so they are kept in long form,
``cells(path, row_no, col_no, header, value, modified_at)``, one schema for
every sheet.

Plan shape.  Cells are hash-partitioned by ``path`` once and sorted once within
a partition; copies are dropped there and every per-sheet fact (column roles,
worst place, the code and name of each team row) is computed by windows over
``path`` and ``(path, row_no)`` in that same order, with no further shuffle or
sort of the cells.  A sheet holds at most a few hundred cells, so partitions by
path are small and even, and cells of a sheet that lie together in the input
stay together in the shuffle, where their repeated paths compress well.  Facts
that span sheets (which sheet of a round counts) are computed on the much
smaller one-row-per-path table and joined back on ``path``, a join for which
the cells are already partitioned.  Texts are cleaned in a projection of their
own, so each cell is cleaned once however many facts use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sailleague.functions.ids import race_key, regatta_key, stable_id, variant_key
from sailleague.functions.scoring import FIRST_NUMBER, score_cell
from sailleague.functions.text import clean_name, code_key, strip_ws

# Header spellings that give a column its role.
CODE_HEADERS = ("Skrót", "Zespół")  # first present wins
NAME_HEADER = "Klub"
PLACE_HEADER = "M-sce"
PLACE_FALLBACK_HEADERS = ("m-ce", "m.śce", "miejsce", "miejsce w regatach")  # compared lower-cased
FINAL_HEADER = "FNL"
RACE_HEADER = r"^[FR][0-9]+$"

CELL_KEY = ["path", "row_no", "col_no"]


# --------------------------------------------------------------------------
# paths
# --------------------------------------------------------------------------


def path_fields(path: Column | str = "path") -> dict[str, Column]:
    """Season, league, round, city and depth read from a sheet's path.

    ``<season>/<league folder>/<round folder>/<title> - <city>.csv``.  A league
    folder starting with digits gets a space after them (``1Liga`` gives
    ``1 Liga``).  The round is the trailing number of the round folder and
    exists only at that depth; ``Qualifications`` or a file one level up has
    none.  The city is the text between the first and second ``-``.
    """
    p = F.col(path) if isinstance(path, str) else path
    seg = F.split(p, "/")
    depth = F.size(seg)
    first = F.get(seg, 0)
    season = F.when(first.rlike("^[0-9]+$"), first.try_cast("int"))
    league = F.regexp_replace(F.get(seg, 1), r"^([0-9]+)(\p{L})", "$1 $2")
    round_digits = F.regexp_extract(F.get(seg, 2), "([0-9]+)$", 1)
    round_no = F.when((depth == 4) & (round_digits != ""), round_digits.try_cast("int"))
    stem = F.regexp_replace(F.element_at(seg, -1), r"(?i)\.csv$", "")
    city = F.coalesce(strip_ws(F.get(F.split(stem, "-"), 1)), F.lit(""))
    return {"season": season, "league": league, "round_no": round_no, "city": city, "depth": depth}


def scan_result_tree(cells: DataFrame) -> DataFrame:
    """Every sheet with the season, league, round and city read from its path.

    One row per distinct path; ``modified_at`` is the latest of the path.
    """
    f = path_fields("path")
    return (
        cells.groupBy("path")
        .agg(F.max("modified_at").alias("modified_at"))
        .select(
            "path",
            f["season"].alias("season"),
            f["league"].alias("league"),
            f["round_no"].alias("round_no"),
            f["city"].alias("city"),
            f["depth"].alias("depth"),
            "modified_at",
        )
    )


# --------------------------------------------------------------------------
# cells and column roles
# --------------------------------------------------------------------------


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """Partition the cells by path and drop copies of a cell (a file read twice)."""
    copy = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy("header", "value"))
    return cells.repartition("path").withColumn("_copy", copy).filter("_copy = 1").drop("_copy")


def clean_header(header: Column | str = "header") -> Column:
    """Header with a leading byte-order mark removed, trimmed."""
    h = F.col(header) if isinstance(header, str) else header
    return strip_ws(F.when(h.startswith("\ufeff"), F.substring(h, 2, 2**31 - 1)).otherwise(h))


def race_role(h: Column) -> Column:
    """Race or final, as a cleaned header says; NULL for other columns."""
    return F.when(h.rlike(RACE_HEADER), "race").when(h == FINAL_HEADER, "final")


def race_number_of(role: Column, h: Column) -> Column:
    """The number in a race's header; the final is race 0."""
    return F.when(role == "race", F.substring(h, 2, 64).try_cast("int")).when(role == "final", F.lit(0)).cast("int")


def annotate_cells(cells: DataFrame) -> DataFrame:
    """Give each cell its column's role and its sheet's and row's facts.

    Input: deduplicated cells partitioned by path (``dedupe_cells``).  Adds

    * ``h``: the cleaned header; ``role``: race, final, code, name, place or
      ignored; ``race_no``; ``rejected`` when the sheet has no code column;
    * ``code_col``, ``name_col``, ``place_col``: the column of each role;
    * ``max_place``: the integer part of the largest first number in any race
      or final cell of the sheet, 0 when there is none;
    * ``row_code``, ``row_name``, ``row_place``: the raw code, name and place
      cells of the cell's row (NULL when the sheet or the row lacks them);
    * ``row_first``: true for one cell of each row, to pick one row per team;
    * ``team``: the row's ``code_key``, cleaned ``name`` and ``variant_id``.
    """
    by_sheet = Window.partitionBy("path").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_row = Window.partitionBy("path", "row_no")
    h = F.col("h")

    def lowest(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("col_no"))).over(by_sheet)

    code_col = F.coalesce(lowest(h == CODE_HEADERS[0]), lowest(h == CODE_HEADERS[1]))
    place_col = F.coalesce(
        lowest(h == PLACE_HEADER), lowest(F.lower(h).isin(*PLACE_FALLBACK_HEADERS))
    )
    cleaned = cells.select("path", "row_no", "col_no", "value", clean_header("header").alias("h"))
    raced = cleaned.select("*", race_role(h).alias("race_role"))
    race_number = F.when(F.col("race_role").isNotNull(), F.regexp_extract("value", FIRST_NUMBER, 1))
    out = raced.select(
        "*",
        code_col.alias("code_col"),
        lowest(h == NAME_HEADER).alias("name_col"),
        place_col.alias("place_col"),
        F.coalesce(F.floor(F.max(race_number.try_cast("double")).over(by_sheet)).try_cast("int"), F.lit(0)).alias("max_place"),
    )
    role = F.coalesce(
        "race_role",
        F.when(F.col("col_no") == F.col("code_col"), "code")
        .when(F.col("col_no") == F.col("name_col"), "name")
        .when(F.col("col_no") == F.col("place_col"), "place")
        .otherwise("ignored"),
    )
    race_no = race_number_of(F.col("race_role"), h)

    def row_value(col_name: str) -> Column:
        return F.max(F.when(F.col("col_no") == F.col(col_name), F.col("value"))).over(by_row)

    with_rows = out.select(
        "*",
        role.alias("role"),
        race_no.alias("race_no"),
        F.col("code_col").isNull().alias("rejected"),
        row_value("code_col").alias("row_code"),
        row_value("name_col").alias("row_name"),
        row_value("place_col").alias("row_place"),
        (F.col("col_no") == F.min("col_no").over(by_row)).alias("row_first"),
    ).drop("race_role")
    # The team of a row is cleaned and hashed once, on the row's first cell,
    # and handed to the row's other cells by a window over the same sorted
    # partition (no further sort or shuffle).
    ck = code_key(F.col("row_code"))
    nm = clean_name(F.col("row_name"))
    team = F.struct(ck.alias("code_key"), nm.alias("name"), stable_id(variant_key(nm, ck)).alias("variant_id"))
    return with_rows.select("*", F.max(F.when(F.col("row_first"), team)).over(by_row).alias("team"))


def classify_sheet_columns(cells: DataFrame) -> DataFrame:
    """The role of every column of every sheet, with its race number.

    One row per distinct ``(path, col_no)``: ``role`` is race, final, code,
    name, place or ignored; ``rejected`` marks every column of a sheet with no
    code column.
    """
    a = annotate_cells(dedupe_cells(cells))
    return a.dropDuplicates(["path", "col_no"]).select(
        "path", "col_no", F.col("h").alias("header"), "role", "race_no", "rejected"
    )


def sheet_max_place(cells: DataFrame) -> DataFrame:
    """Per sheet, the worst place written in any race or final cell (0 if none)."""
    a = annotate_cells(dedupe_cells(cells))
    return a.groupBy("path").agg(F.max("max_place").cast("int").alias("max_place"))


def scored_cells(annotated: DataFrame) -> DataFrame:
    """Race and final cells of annotated cells, scored by the league rules."""
    race = annotated.filter(F.col("role").isin("race", "final"))
    s = score_cell(F.col("value"), F.col("max_place"))
    return race.select("*", s.alias("_score")).select(
        "*",
        F.col("_score.place").alias("place"),
        F.col("_score.penalty").cast("int").alias("penalty"),
        F.col("_score.imputed").alias("imputed"),
    ).drop("_score")


def score_race_cells(cells: DataFrame) -> DataFrame:
    """Every race and final cell as a place, a penalty flag and an imputed flag."""
    a = annotate_cells(dedupe_cells(cells))
    return scored_cells(a).select("path", "row_no", "col_no", "value", "place", "penalty", "imputed")


def canonical_rows(cells: DataFrame) -> DataFrame:
    """Each team row with its raw code, name and place cells, its number of cells and whether its sheet is rejected.

    A cell is NULL when the sheet has no such column or the row lacks it.
    """
    a = annotate_cells(dedupe_cells(cells))
    n_cells = F.count(F.lit(1)).over(Window.partitionBy("path", "row_no"))
    return a.withColumn("n_cells", n_cells).filter("row_first").select(
        "path", "row_no",
        F.col("row_code").alias("code"),
        F.col("row_name").alias("name"),
        F.col("row_place").alias("place_text"),
        "n_cells", "rejected",
    )


def conform_headers(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical fields per team row, and the sheets lacking a required column.

    ``rows`` are those of ``canonical_rows``, best written first, since both results
    read them.  Returns ``(rows, rejects)``: the rows of sheets with a code column, and
    each sheet without one, with its reason and number of cells.
    """
    rejects = (
        rows.filter("rejected")
        .groupBy("path")
        .agg(F.sum("n_cells").alias("n_cells"))
        .select("path", F.lit("no code column").alias("reason"), "n_cells")
    )
    return rows.filter("NOT rejected").drop("n_cells", "rejected"), rejects


def unpivot_race_cells(cells: DataFrame) -> DataFrame:
    """One row per team row and race column, with the row's code and name.

    Sheets without a code column are left out; blank race cells stay; values
    are returned as written.
    """
    a = annotate_cells(dedupe_cells(cells))
    return a.filter(~F.col("rejected") & F.col("role").isin("race", "final")).select(
        "path", "row_no",
        F.col("row_code").alias("code"),
        F.col("row_name").alias("name"),
        "col_no",
        F.col("h").alias("race_label"),
        "race_no",
        (F.col("role") == "final").alias("is_final"),
        F.col("value").alias("raw"),
    )


# --------------------------------------------------------------------------
# which sheets count
# --------------------------------------------------------------------------


def sheet_catalog(cells: DataFrame) -> DataFrame:
    """One row per sheet with its path fields and whether it counts.

    A sheet counts when it has a round number and a code column and is the
    greatest path (binary order) among such sheets of its (season, league,
    round).  ``reason`` says why a sheet does not count.

    Built from ``path``, ``header`` and ``modified_at`` alone, by an aggregate
    that combines each input partition to one row per sheet before the shuffle;
    repeated cells do not change the answer.
    """
    # Only a header that holds such a spelling can be one once it is cleaned.
    spelled = F.col("header").rlike("|".join(CODE_HEADERS))
    has_code = F.when(spelled, clean_header("header").isin(*CODE_HEADERS)).otherwise(False)
    per_path = cells.groupBy("path").agg(F.max("modified_at").alias("modified_at"), F.max(has_code).alias("has_code"))
    # As a row of its own, a path is taken apart once for each sheet.  Otherwise a later
    # filter on the round is applied to the path of every cell, before cells are combined.
    fields = F.struct(*[column.alias(name) for name, column in path_fields("path").items() if name != "depth"])
    sheets = per_path.select("path", "modified_at", "has_code", F.inline(F.array(fields)))
    eligible = F.col("round_no").isNotNull() & F.col("has_code")
    best = F.max(F.when(eligible, F.col("path"))).over(Window.partitionBy("season", "league", "round_no"))
    return sheets.select(
        "*",
        (eligible & (F.col("path") == best)).alias("counted"),
        F.when(F.col("round_no").isNull(), "no round number")
        .when(~F.col("has_code"), "no code column")
        .when(F.col("path") != best, "displaced by a greater path in the same round")
        .alias("reason"),
        stable_id(regatta_key("league", "season", "round_no")).alias("regatta_id"),
    )


def is_team_header(h: Column) -> Column:
    """Whether a cleaned header can be that of a code, name or overall-place column."""
    return h.isin(*CODE_HEADERS, NAME_HEADER, PLACE_HEADER) | F.lower(h).isin(*PLACE_FALLBACK_HEADERS)


def team_cells(cells: DataFrame) -> DataFrame:
    """Only the cells of code, name and overall-place columns.

    The roles of those columns, and each row's code, name and place, depend
    on these cells alone, so jobs that need no race cell (regatta results and
    everything scored from them) window over roughly a tenth of the cells.
    The filter is per cell and runs before the first shuffle.
    """
    return cells.filter(is_team_header(clean_header("header")))


def counted_cells(cells: DataFrame, team_only: bool = False) -> DataFrame:
    """Annotated cells of counted sheets, with season, league, round and IDs.

    With ``team_only`` only the code, name and place columns are annotated
    (``team_cells``); their roles and row values are the same, while
    ``max_place`` and ``row_first``, which need the other columns, are not
    meaningful.
    """
    a = annotate_cells(dedupe_cells(team_cells(cells) if team_only else cells))
    counted = sheet_catalog(cells).filter("counted").select(
        "path", "season", "league", "round_no", "city", "regatta_id"
    )
    return a.join(counted, "path")


def team_columns() -> list[Column]:
    """code_key, name and variant_id of a cell's team row (see ``annotate_cells``)."""
    return [F.col(f"team.{c}").alias(c) for c in ("code_key", "name", "variant_id")]


def race_id_column() -> Column:
    return stable_id(race_key("league", "season", "round_no", "race_no", "h")).alias("race_id")


def round_sheet_conflicts(cells: DataFrame) -> DataFrame:
    """Rounds with more than one sheet: which sheet is kept, which rejected.

    Only sheets with a round number take part; the greatest path of the round
    in binary order is kept.
    """
    tree = scan_result_tree(cells).filter(F.col("round_no").isNotNull())
    w = Window.partitionBy("season", "league", "round_no")
    return (
        tree.select(
            "path", "season", "league", "round_no",
            (F.col("path") == F.max("path").over(w)).alias("kept"),
            F.count(F.lit(1)).over(w).alias("n_paths"),
        )
        .filter(F.col("n_paths") >= 2)
    )
