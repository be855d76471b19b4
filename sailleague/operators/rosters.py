"""Rosters and sailors: who sailed for which team, and sailor identities.

Roster files list ``(sailor, club, round)`` per league season.  Names arrive
padded, doubled-spaced, upper-cased or with a trailing comma; matching
therefore uses either the exact white-space-normalized name or the
accent-folded key (``fold_name``), as each job states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sailleague.functions.ids import legacy_id, roster_sailor_key, sailor_name_key, stable_id
from sailleague.functions.labels import integral_number
from sailleague.functions.text import WS_CLASS, fold_name, full_name_key, squish, strip_ws

DEFAULT_LEAGUE = "Ekstraklasa"
DEFAULT_SEASON = 2024
# Misspellings of league names seen in roster file names, and their fixes.
LEAGUE_SPELLING_FIXES = {"Ekstraklsa": "Ekstraklasa"}
MISSING_SURNAME = "Brak"

# Headers under which files give a sailor's name, the club code and the sailor ID; the first that a file has wins.
NAME_HEADERS = ("Zawodnik", "Imie i nazwisko", "Imię i nazwisko", "Nazwisko i imię")
CODE_HEADERS = ("Skrót", "Skrot", "Klub", "Zespół", "Zespol", "Skrót klubu", "Skrot klubu")
ID_HEADERS = ("ID_Zawodnika", "ID", "id zawodnika")

ROSTER_FILE = r"^Zawodnicy_(.+)_([0-9]{4})\.csv$"


def _display_league(c: Column) -> Column:
    """League folder spelling to display spelling (``1Liga`` -> ``1 Liga``)."""
    return F.regexp_replace(c, r"^([0-9]+)(\p{L})", "$1 $2")


def scan_rosters(roster: DataFrame, league=None, season=None, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Roster rows with league and season from the file name.

    ``Zawodnicy_<league>_<year>.csv`` gives both (underscores allowed in the
    league, the typo ``Ekstraklsa`` corrected).  Arguments, values or columns,
    override the name where they aren't null; without either the defaults are
    Ekstraklasa and 2024.  Columns to ``keep`` are added.
    """
    fname = F.element_at(F.split("path", "/"), -1)
    named = fname.rlike(ROSTER_FILE)
    lg = F.when(named, F.regexp_extract(fname, ROSTER_FILE, 1))
    for wrong, right in LEAGUE_SPELLING_FIXES.items():
        lg = F.when(lg == wrong, F.lit(right)).otherwise(lg)
    yr = F.when(named, F.regexp_extract(fname, ROSTER_FILE, 2).cast("int"))
    return roster.select(
        "path", "row_no", "sailor", "club", "round",
        F.coalesce(F.lit(league).cast("string"), lg, F.lit(DEFAULT_LEAGUE)).alias("league"),
        F.coalesce(F.lit(season).cast("int"), yr, F.lit(DEFAULT_SEASON)).alias("season"),
        *keep,
    )


def split_full_name(full: Column) -> tuple[Column, Column]:
    """First token as first name, the rest as surname (``Brak`` if none)."""
    tokens = F.split(full, " ")
    first = F.get(tokens, 0)
    rest = F.array_join(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1))), " ")
    last = F.when(F.size(tokens) > 1, rest).otherwise(F.lit(MISSING_SURNAME))
    return first, last


def usable_name(c: Column) -> Column:
    """A name that is present: not NULL, not empty, not the text ``nan``."""
    return c.isNotNull() & (c != "") & (c != "nan")


def build_sailor_table(roster: DataFrame) -> DataFrame:
    """The sailor table: one row per distinct (first name, surname).

    Case and punctuation are part of the row (``Ada Test,`` stays); the ID is
    the stable ID of the folded name, so it ignores case and accents.
    """
    full = squish(F.col("sailor"))
    rows = roster.select(full.alias("full")).filter(usable_name(F.col("full")))
    first, last = split_full_name(F.col("full"))
    people = rows.select(first.alias("first_name"), last.alias("last_name")).distinct()
    key = full_name_key("first_name", "last_name")
    return people.select(
        "first_name", "last_name", key.alias("name_key"),
        stable_id(sailor_name_key(key)).alias("sailor_id"),
    )


def normalize_person_names(sailors: DataFrame) -> DataFrame:
    """Every listed sailor with an accent-folded name key."""
    return sailors.select("sailor_id", full_name_key("first_name", "last_name").alias("name_key"))


def assign_name_ids(entries: DataFrame) -> DataFrame:
    """Sailor ID from the folded name alone, with how many entries carry it."""
    keyed = entries.select(full_name_key("first_name", "last_name").alias("name_key"))
    return keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).select(
        "name_key", stable_id(sailor_name_key("name_key")).alias("sailor_id"), "n"
    )


def _with_legacy_parts(roster: DataFrame) -> DataFrame:
    sailor = strip_ws(F.col("sailor"))
    tokens = F.split(sailor, WS_CLASS + "+")
    first = F.get(tokens, 0)
    rest = F.array_join(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1))), " ")
    last = F.when(F.size(tokens) > 1, rest).otherwise(F.lit(MISSING_SURNAME))
    club = strip_ws(F.coalesce(F.col("club"), F.lit("")))
    return roster.select("*", first.alias("first_name"), last.alias("last_name"), club.alias("club_code"))


def _legacy_parts(roster: DataFrame) -> DataFrame:
    sailor = strip_ws(F.col("sailor"))
    return _with_legacy_parts(roster.filter(sailor.isNotNull() & (sailor != "")))


def legacy_id_column() -> Column:
    key = F.concat(
        F.upper(F.substring("first_name", 1, 3)),
        F.upper(F.substring("last_name", 1, 3)),
        F.upper(F.substring("club_code", 1, 3)),
    )
    return legacy_id(key)


def assign_legacy_ids(roster: DataFrame) -> DataFrame:
    """The short legacy sailor ID from name and club prefixes."""
    parts = _legacy_parts(roster).select("first_name", "last_name", "club_code").distinct()
    return parts.select(
        "first_name", "last_name", F.col("club_code").alias("club"),
        legacy_id_column().alias("legacy_id"),
    )


def build_legacy_appearances(roster: DataFrame) -> DataFrame:
    """First-generation appearances keyed by concatenation.

    ``regatta_key`` = season, round and ``1`` (2024, 3 gives ``202431``);
    ``appearance_key`` = legacy ID and round.  These keys do not join to the
    hashed regatta IDs; they reproduce the first roster format.
    """
    parts = _legacy_parts(roster)
    rnd = strip_ws(F.col("round"))
    season = F.regexp_extract(F.col("path"), "([0-9]{4})", 1)
    return (
        parts.filter(rnd.rlike("^[0-9]+$"))
        .select(
            "path", "row_no",
            legacy_id_column().alias("legacy_id"),
            F.concat(season, rnd, F.lit("1")).alias("regatta_key"),
            F.concat(legacy_id_column().cast("string"), rnd).alias("appearance_key"),
            F.col("club_code").alias("code"),
        )
    )


def match_sailors(roster: DataFrame, sailors: DataFrame) -> DataFrame:
    """Roster rows matched to listed sailors by folded name.

    A key held by several listed sailors resolves to the greatest sailor ID.
    Every roster row with a name is returned, matched or not.
    """
    rows = roster.filter(F.col("sailor").isNotNull()).select(
        "path", "row_no", fold_name("sailor").alias("name_key")
    )
    return rows.join(sailor_keys(sailors), "name_key", "left").select(
        "path", "row_no", "name_key", "sailor_id", F.col("sailor_id").isNotNull().alias("matched")
    )


def sailor_keys(sailors: DataFrame) -> DataFrame:
    """One sailor ID per folded full name: the greatest of the namesakes."""
    return (
        sailors.select(full_name_key("first_name", "last_name").alias("name_key"), "sailor_id")
        .groupBy("name_key")
        .agg(F.max("sailor_id").alias("sailor_id"))
    )


def keyed_roster_with_sailors(roster: DataFrame, sailors: DataFrame) -> DataFrame:
    """``roster_regatta_keys`` with the matched ``sailor_id`` (NULL if none).

    A sailor's name repeats on every roster line of the sailor, so names are
    folded once per distinct spelling (a map-side combined distinct) and
    matched to the sailor list there; the roster rows then take the ID by
    their raw name, and the roster is not joined back to itself by row.
    """
    keyed = roster_regatta_keys(roster)
    spellings = keyed.select("sailor").filter(F.col("sailor").isNotNull()).distinct()
    ids = (
        spellings.select("sailor", fold_name("sailor").alias("name_key"))
        .join(sailor_keys(sailors), "name_key")
        .select("sailor", "sailor_id")
    )
    return keyed.join(ids, "sailor", "left")


def resolve_roster_ids(roster: DataFrame, sailors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster names resolved to IDs by exact normalized full name.

    Returns ``(resolved, unresolved)``: distinct (name, sailor_id, code) for
    matched rows (a name held by two sailors gives both IDs), and the distinct
    names without a match.
    """
    master = sailors.select(
        squish(F.concat_ws(" ", strip_ws(F.col("first_name")), strip_ws(F.col("last_name")))).alias("name"),
        "sailor_id",
    ).distinct()
    rows = roster.select(squish(F.col("sailor")).alias("name"), strip_ws(F.col("club")).alias("code")).filter(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    resolved = rows.join(master, "name").select("name", "sailor_id", "code").distinct()
    unresolved = rows.select("name").distinct().join(master.select("name"), "name", "left_anti")
    return resolved, unresolved


def resolved_roster_table(resolved: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Resolved and unresolved names in one table with a ``matched`` flag."""
    return resolved.select("name", "sailor_id", "code", F.lit(True).alias("matched")).unionByName(
        unresolved.select(
            "name",
            F.lit(None).cast("long").alias("sailor_id"),
            F.lit(None).cast("string").alias("code"),
            F.lit(False).alias("matched"),
        )
    )


def roster_sailor_codes(roster: DataFrame) -> DataFrame:
    """Distinct (sailor, code, source file) pairs from all roster files."""
    sailor = squish(F.col("sailor"))
    return (
        roster.select(sailor.alias("sailor"), strip_ws(F.col("club")).alias("code"), "path")
        .filter(usable_name(F.col("sailor")))
        .distinct()
    )


def roster_regatta_keys(roster: DataFrame) -> DataFrame:
    """Roster rows with (season, league, round_no) as regattas are keyed.

    The season is the four-digit year of the path; the league comes from the
    file name (``scan_rosters``), displayed like sheet leagues (``1Liga`` is
    ``1 Liga``); the round is the trimmed round text when it is an integer.
    """
    scanned = scan_rosters(roster)
    rnd = strip_ws(F.col("round"))
    year = F.regexp_extract(F.col("path"), "(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return scanned.select(
        "*",
        F.when(year != "", year.cast("int")).alias("path_season"),
        _display_league(F.col("league")).alias("display_league"),
        F.when(rnd.rlike("^[0-9]+$"), rnd.try_cast("int")).alias("round_no"),
    )


def roster_reject_report(roster: DataFrame, sailors: DataFrame, regattas: DataFrame) -> DataFrame:
    """Roster rows that cannot become appearances, with the first failing test.

    Tests in order: ``no_name``, ``no_sailor`` (no folded-name match),
    ``no_round`` (round is not an integer), ``no_regatta`` (no regatta of that
    season, league and round).
    """
    return reject_reasons(keyed_roster_with_sailors(roster, sailors), regattas)


def reject_reasons(keyed: DataFrame, regattas: DataFrame) -> DataFrame:
    """The first failing test of each keyed roster row (``keyed_roster_with_sailors``)."""
    cat = regattas.select(
        F.col("season").alias("path_season"), F.col("league").alias("display_league"), "round_no",
        F.lit(True).alias("_has_regatta"),
    ).distinct()
    name = strip_ws(F.col("sailor"))
    joined = keyed.join(cat, ["path_season", "display_league", "round_no"], "left")
    reason = (
        F.when(~usable_name(name), "no_name")
        .when(F.col("sailor_id").isNull(), "no_sailor")
        .when(F.col("round_no").isNull(), "no_round")
        .when(F.col("_has_regatta").isNull(), "no_regatta")
    )
    return joined.select("path", "row_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def header_place(names: Column, headers: tuple[str, ...]) -> Column:
    """Where the first of some headers stands among a file's lower-cased header names, from 1; NULL if it has none."""
    places = [F.array_position(names, header.lower()) for header in headers]
    return F.coalesce(*(F.when(place > 0, place) for place in places)).cast("int")


def sort_lines_by_content(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tell roster files from ID lists by the headers they have.

    ``lines`` come from ``read_by_header`` with header lines kept.  Returns
    ``(roster, ids, rejects)``: (name, code) of files with a name and a code
    column, (name, sailor_id) of files with a name and an ID column, and each other
    file once with the columns it lacks.  A file with all three columns gives both.
    Names and codes are trimmed and inner white space is collapsed; rows where
    either is missing, empty or ``nan`` are dropped, and so are IDs that are no
    whole numbers.
    """
    roles = {"name": NAME_HEADERS, "code": CODE_HEADERS, "sailor_id": ID_HEADERS}
    found = lines.select("_file", "_fields", *(header_place(F.col("_names"), headers).alias(role) for role, headers in roles.items()))
    value = lambda role: F.get("_fields", F.col(role) - 1)
    rows = found.filter(F.size("_fields") > 0)
    name, code = squish(value("name")), squish(value("code"))
    # As rows of their own, texts are cleaned once, not again by each filter below.
    cleaned = lambda *columns: F.inline(F.array(F.struct(*columns)))
    roster = rows.filter("name IS NOT NULL AND code IS NOT NULL").select(cleaned(name.alias("name"), code.alias("code")))
    ids = rows.filter("name IS NOT NULL AND sailor_id IS NOT NULL").select(cleaned(name.alias("name"), integral_number(value("sailor_id")).alias("sailor_id")))
    lacking = F.concat_ws(", ", *(F.when(F.col(role).isNull(), F.lit(role)) for role in roles))
    rejects = found.filter("name IS NULL OR (code IS NULL AND sailor_id IS NULL)").select("_file", lacking.alias("missing")).distinct()
    return (
        roster.filter(usable_name(F.col("name")) & usable_name(F.col("code"))),
        ids.filter(usable_name(F.col("name")) & F.col("sailor_id").isNotNull()),
        rejects,
    )


def sailor_id_crosswalk(roster: DataFrame, sailors: DataFrame) -> DataFrame:
    """The listed sailor behind every ID that older appearance tables carry.

    Those tables number sailors in three ways: ``legacy`` by prefixes of name and
    club, ``name`` by the folded name, and ``season`` by league, club, name and
    season (``infer_appearances``; a row without a club has none).  Each is computed for the
    roster rows that match a listed sailor.  ``n_sailors`` above 1 means that the old
    ID alone does not tell who it was; all candidates are kept.
    """
    rows = scan_rosters(roster).select("sailor", "club", "league", "season").distinct().withColumn("name_key", fold_name("sailor"))
    found = rows.join(sailor_keys(sailors), "name_key")
    code, full = strip_ws("club"), squish("sailor")
    old = {
        "legacy": F.when(strip_ws("sailor") != "", legacy_id_column()),
        "name": stable_id(sailor_name_key("name_key")),
        "season": F.when((code != "") & usable_name(full), stable_id(roster_sailor_key(_display_league(F.col("league")), code, full, F.col("season")))),
    }
    ids = _with_legacy_parts(found).select("sailor_id", F.explode(F.array(*(F.struct(F.lit(scheme).alias("scheme"), old_id.alias("old_id")) for scheme, old_id in old.items()))).alias("old"))
    pairs = ids.select("old.scheme", "old.old_id", "sailor_id").filter("old_id IS NOT NULL").distinct()
    return pairs.withColumn("n_sailors", F.count(F.lit(1)).over(Window.partitionBy("scheme", "old_id")))
