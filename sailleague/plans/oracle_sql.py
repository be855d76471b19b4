"""Reference SQL (DuckDB) stating what the jobs return.

Each constant is a complete query over the raw tables registered as views
under their table names.  The tests compare every job with its SQL; the SQL
is written independently of the DataFrame code, straight from each job's
definition, so the two cross-check each other.
"""

from __future__ import annotations

# White space as Python's str.split() understands it (RE2 syntax).
_WS = r"[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _squish(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')"


def _code_key(x: str) -> str:
    return f"upper(regexp_replace(coalesce({x}, ''), '{_WS}', '', 'g'))"


def _sid(x: str) -> str:
    return f"(('0x' || substr(sha1({x}), 1, 8))::BIGINT % 100000000)"


def _fold(x: str) -> str:
    ascii_only = "regexp_replace(strip_accents(" + x + "), '[^\\x{00}-\\x{7F}]', '', 'g')"
    return "lower(" + _squish(ascii_only) + ")"


_RACE = "regexp_full_match(h, '[FR][0-9]+')"

SHEET_CTES = f"""
WITH cells AS (
  SELECT DISTINCT ON (path, row_no, col_no) path, row_no, col_no, header, value, modified_at
  FROM sheet_cells
),
hc AS (
  SELECT *, {_strip("regexp_replace(header, '^\\x{FEFF}', '')")} AS h FROM cells
),
sheet AS (
  SELECT path,
    coalesce(min(col_no) FILTER (WHERE h = 'Skrót'), min(col_no) FILTER (WHERE h = 'Zespół')) AS code_col,
    min(col_no) FILTER (WHERE h = 'Klub') AS name_col,
    coalesce(min(col_no) FILTER (WHERE h = 'M-sce'),
             min(col_no) FILTER (WHERE lower(h) IN ('m-ce', 'm.śce', 'miejsce', 'miejsce w regatach'))) AS place_col,
    coalesce(CAST(floor(max(TRY_CAST(regexp_extract(value, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE))
      FILTER (WHERE {_RACE} OR h = 'FNL')) AS INTEGER), 0) AS max_place,
    max(modified_at) AS modified_at
  FROM hc GROUP BY path
),
ann AS (
  SELECT hc.path, hc.row_no, hc.col_no, hc.header, hc.value, hc.h,
    s.code_col, s.name_col, s.place_col, s.max_place,
    CASE WHEN {_RACE} THEN 'race' WHEN h = 'FNL' THEN 'final'
         WHEN col_no = code_col THEN 'code' WHEN col_no = name_col THEN 'name'
         WHEN col_no = place_col THEN 'place' ELSE 'ignored' END AS role,
    CASE WHEN {_RACE} THEN TRY_CAST(substr(h, 2) AS INTEGER) WHEN h = 'FNL' THEN 0 END AS race_no,
    s.code_col IS NULL AS rejected
  FROM hc JOIN sheet s USING (path)
),
rowv AS (
  SELECT path, row_no,
    max(CASE WHEN col_no = code_col THEN value END) AS row_code,
    max(CASE WHEN col_no = name_col THEN value END) AS row_name,
    max(CASE WHEN col_no = place_col THEN value END) AS row_place
  FROM ann GROUP BY path, row_no
),
segs AS (
  SELECT s.*, string_split(path, '/') AS seg FROM sheet s
),
paths AS (
  SELECT path, modified_at, code_col IS NOT NULL AS has_code, len(seg) AS depth,
    CASE WHEN regexp_full_match(seg[1], '[0-9]+') THEN TRY_CAST(seg[1] AS INTEGER) END AS season,
    regexp_replace(seg[2], '^([0-9]+)(\\p{{L}})', '\\1 \\2') AS league,
    CASE WHEN len(seg) = 4 AND regexp_extract(seg[3], '([0-9]+)$', 1) <> ''
         THEN TRY_CAST(regexp_extract(seg[3], '([0-9]+)$', 1) AS INTEGER) END AS round_no,
    coalesce({_strip("string_split(regexp_replace(seg[len(seg)], '\\.csv$', '', 'i'), '-')[2]")}, '') AS city
  FROM segs
),
catalog AS (
  SELECT *,
    max(CASE WHEN round_no IS NOT NULL AND has_code THEN path END)
      OVER (PARTITION BY season, league, round_no) AS best
  FROM paths
),
counted AS (
  SELECT path, season, league, round_no, city,
    {_sid("'regaty|liga_poziom=' || league || '|rok=' || season || '|runda=' || round_no")} AS regatta_id
  FROM catalog WHERE round_no IS NOT NULL AND has_code AND path = best
),
team AS (
  SELECT path, row_no, row_code, row_name, row_place,
    {_code_key("row_code")} AS code_key,
    {_squish("coalesce(row_name, '')")} AS name
  FROM rowv
),
team_ids AS (
  SELECT *, {_sid("'KLUB_WARIANT|liga_poziom=ALL|Nazwa=' || name || '|Skrot=' || code_key")} AS variant_id FROM team
),
race_cells AS (
  SELECT a.*, {_strip("a.value")} AS s FROM ann a WHERE role IN ('race', 'final')
),
scored AS (
  SELECT *,
    CASE WHEN value IS NULL OR s = '' THEN CAST(max_place AS DECIMAL(5,2))
         WHEN s LIKE '%(DNF)%' OR s LIKE '%(SCP)%' OR s LIKE '%(DSQ)%' OR s LIKE '%(OCS)%'
           OR s LIKE '%(DNC)%' OR s LIKE '%(DNE)%' OR s LIKE '%(RET)%' OR s LIKE '%(TLE)%'
           THEN CAST(max_place AS DECIMAL(5,2))
         WHEN s = '2.5 (RDG)' THEN 2.5 WHEN s = '13 (DSQ + SCP)' THEN 13 WHEN s = '10 (OCS0' THEN 10
         WHEN regexp_matches(s, '[0-9]') THEN TRY_CAST(regexp_extract(s, '([0-9]+(\\.[0-9]+)?)', 1) AS DECIMAL(5,2))
         ELSE CAST(max_place AS DECIMAL(5,2)) END AS place,
    CASE WHEN value IS NULL OR s = '' THEN 0
         WHEN s LIKE '%(DNF)%' OR s LIKE '%(SCP)%' OR s LIKE '%(DSQ)%' OR s LIKE '%(OCS)%'
           OR s LIKE '%(DNC)%' OR s LIKE '%(DNE)%' OR s LIKE '%(RET)%' OR s LIKE '%(TLE)%' THEN 1
         WHEN s IN ('2.5 (RDG)', '13 (DSQ + SCP)', '10 (OCS0') THEN 1 ELSE 0 END AS penalty,
    (value IS NULL OR s = '' OR NOT (
        s LIKE '%(DNF)%' OR s LIKE '%(SCP)%' OR s LIKE '%(DSQ)%' OR s LIKE '%(OCS)%'
        OR s LIKE '%(DNC)%' OR s LIKE '%(DNE)%' OR s LIKE '%(RET)%' OR s LIKE '%(TLE)%'
        OR s IN ('2.5 (RDG)', '13 (DSQ + SCP)', '10 (OCS0') OR regexp_matches(s, '[0-9]'))) AS imputed
  FROM race_cells
),
race_results AS (
  SELECT c.season, c.league, c.round_no, x.h AS race_label, x.row_no, x.race_no, c.regatta_id,
    {_sid("'wyscig|liga_poziom=' || c.league || '|index=' || x.race_no || '|race=' || x.h || '|rok=' || c.season || '|runda=' || c.round_no")} AS race_id,
    t.variant_id, t.code_key, t.name, x.place, x.penalty, x.imputed, 0 AS boat_no
  FROM scored x JOIN counted c USING (path) JOIN team_ids t USING (path, row_no)
),
races AS (
  SELECT DISTINCT x.path, x.col_no, c.season, c.league, c.round_no, c.regatta_id, x.h AS race_label, x.race_no,
    x.role = 'final' AS is_final,
    {_sid("'wyscig|liga_poziom=' || c.league || '|index=' || x.race_no || '|race=' || x.h || '|rok=' || c.season || '|runda=' || c.round_no")} AS race_id
  FROM race_cells x JOIN counted c USING (path)
),
regatta_results AS (
  SELECT c.season, c.league, c.round_no, a.row_no, c.regatta_id, t.variant_id, t.code_key, t.name,
    TRY_CAST(regexp_extract(a.value, '([0-9]+)', 1) AS INTEGER) AS place
  FROM ann a JOIN counted c USING (path) JOIN team_ids t USING (path, row_no)
  WHERE a.role = 'place' AND regexp_matches(a.value, '[0-9]')
),
points AS (
  SELECT season, league, round_no, row_no, code_key, place,
    CASE WHEN place BETWEEN 1 AND 18 THEN 19 - place ELSE 0 END AS points,
    regatta_id
  FROM regatta_results
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, league, code_key ORDER BY place, round_no, row_no) AS rn
  FROM points
),
totals AS (
  SELECT season, league, code_key, sum(points) AS season_points, count(*) AS rounds,
    min(CASE WHEN rn = 1 THEN place END) AS best1, min(CASE WHEN rn = 2 THEN place END) AS best2,
    min(CASE WHEN rn = 3 THEN place END) AS best3, min(CASE WHEN rn = 4 THEN place END) AS best4
  FROM ranked GROUP BY season, league, code_key
),
mentions AS (
  SELECT path, row_no, code, {_code_key("code")} AS code_key, name FROM (
    SELECT path, row_no, name,
      CASE WHEN raw_code <> '' THEN raw_code
           WHEN substr(regexp_replace(upper(name), '[^A-Z0-9]', '', 'g'), 1, 6) <> ''
             THEN substr(regexp_replace(upper(name), '[^A-Z0-9]', '', 'g'), 1, 6)
           ELSE 'TMP' END AS code
    FROM (
      SELECT r.path, r.row_no, coalesce({_strip("r.row_code")}, '') AS raw_code,
        {_squish("coalesce(r.row_name, '')")} AS name
      FROM rowv r JOIN sheet s USING (path) WHERE s.code_col IS NOT NULL
    ) WHERE raw_code <> '' OR name <> ''
  )
),
aliases AS (
  SELECT DISTINCT registry_id AS club_id, {_code_key("alias")} AS code_key, name FROM (
    SELECT registry_id, name, unnest(string_split(codes, ';')) AS alias FROM club_registry
  ) WHERE {_code_key("alias")} <> ''
),
display AS (
  SELECT code_key, arg_max(code, (n, length(code), code)) AS code FROM (
    SELECT code_key, code, count(*) AS n FROM mentions GROUP BY ALL
  ) GROUP BY code_key
),
pairs AS (
  SELECT d.code, p.code_key, p.name, p.n FROM (
    SELECT code_key, name, count(*) AS n FROM mentions GROUP BY ALL
  ) p JOIN display d USING (code_key)
),
variants AS (
  SELECT p.code, p.code_key, p.name, a.club_id,
    {_sid("'KLUB_WARIANT|liga_poziom=ALL|Nazwa=' || p.name || '|Skrot=' || p.code_key")} AS variant_id
  FROM pairs p LEFT JOIN aliases a USING (code_key)
),
picks AS (
  SELECT code_key,
    arg_min(variant_id, (code, name, variant_id)) AS first_variant_id,
    arg_max(variant_id, (code, name, variant_id)) AS last_variant_id,
    count(DISTINCT variant_id) AS n_variants
  FROM variants GROUP BY code_key
),
survey_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match({_strip("sailor_ref")}, '[+-]?([0-9]+(\\.0*)?|\\.0+)')
         THEN TRY_CAST(coalesce(nullif(regexp_extract({_strip("sailor_ref")}, '^([+-]?[0-9]*)', 1), ''), '0') AS BIGINT) END AS sailor_id,
    CASE WHEN regexp_full_match({_strip("regatta_ref")}, '[+-]?([0-9]+(\\.0*)?|\\.0+)')
         THEN TRY_CAST(coalesce(nullif(regexp_extract({_strip("regatta_ref")}, '^([+-]?[0-9]*)', 1), ''), '0') AS BIGINT) END AS regatta_id,
    CASE WHEN regexp_full_match({_strip("regatta_place")}, '[+-]?([0-9]+(\\.0*)?|\\.0+)')
         THEN TRY_CAST(coalesce(nullif(regexp_extract({_strip("regatta_place")}, '^([+-]?[0-9]*)', 1), ''), '0') AS INTEGER) END AS place_int
  FROM survey_answers
),
apps AS (
  SELECT DISTINCT sailor_id, regatta_id, {_code_key("code")} AS code_key
  FROM survey_typed WHERE sailor_id IS NOT NULL AND regatta_id IS NOT NULL
),
crew AS (
  SELECT a.sailor_id, a.regatta_id, a.code_key, r.season, r.league, r.round_no, r.race_label, r.row_no,
    r.place, r.penalty, r.boat_no
  FROM apps a JOIN race_results r USING (regatta_id, code_key)
),
sailor_pts AS (
  SELECT a.sailor_id, a.regatta_id, a.code_key, p.season, p.league, p.round_no, p.points
  FROM (SELECT DISTINCT sailor_id, regatta_id, code_key FROM crew) a
  JOIN points p USING (regatta_id, code_key)
)
"""

SCAN_RESULT_TREE_SQL = SHEET_CTES + """
SELECT path, season, league, round_no, city, depth, modified_at FROM paths
"""

CLASSIFY_SHEET_COLUMNS_SQL = SHEET_CTES + """
SELECT DISTINCT path, col_no, h AS header, role, race_no, rejected FROM ann
"""

SHEET_MAX_PLACE_SQL = SHEET_CTES + """
SELECT path, max_place FROM sheet
"""

SCORE_RACE_CELLS_SQL = SHEET_CTES + """
SELECT path, row_no, col_no, value, place, penalty, imputed FROM scored
"""

UNPIVOT_RACE_CELLS_SQL = SHEET_CTES + """
SELECT a.path, a.row_no, r.row_code AS code, r.row_name AS name, a.col_no, a.h AS race_label, a.race_no,
  a.role = 'final' AS is_final, a.value AS raw
FROM ann a JOIN rowv r USING (path, row_no)
WHERE NOT a.rejected AND a.role IN ('race', 'final')
"""

CONFORM_HEADERS_SQL = SHEET_CTES + """
SELECT r.path, r.row_no, r.row_code AS code, r.row_name AS name, r.row_place AS place_text
FROM rowv r JOIN sheet s USING (path) WHERE s.code_col IS NOT NULL
"""

ROUND_SHEET_CONFLICTS_SQL = SHEET_CTES + """
SELECT path, season, league, round_no, path = max(path) OVER w AS kept, count(*) OVER w AS n_paths
FROM paths WHERE round_no IS NOT NULL
WINDOW w AS (PARTITION BY season, league, round_no)
QUALIFY count(*) OVER w >= 2
"""

BUILD_REGATTAS_SQL = SHEET_CTES + """
SELECT season, league, round_no, regatta_id, league || ' - Runda ' || round_no AS name, city, path FROM counted
"""

REGATTA_CATALOG_SQL = SHEET_CTES + """
SELECT DISTINCT regatta_id, league, round_no, season FROM counted
"""

BUILD_RACES_SQL = SHEET_CTES + """
SELECT season, league, round_no, regatta_id, race_label, race_no, is_final, race_id FROM races
"""

BUILD_RACE_RESULTS_SQL = SHEET_CTES + """
SELECT season, league, round_no, race_label, row_no, race_id, variant_id, code_key, name, place, penalty, imputed, boat_no
FROM race_results
"""

MERGE_EXPORTS_SQL = SHEET_CTES + """
SELECT season, league, round_no, race_label, row_no, race_id, variant_id, place, penalty FROM race_results
"""

BUILD_REGATTA_RESULTS_SQL = SHEET_CTES + """
SELECT season, league, round_no, row_no, regatta_id, variant_id, code_key, name, place FROM regatta_results
"""

MERGE_REGATTA_RESULTS_SQL = SHEET_CTES + """
SELECT regatta_id, variant_id, place, season, league, round_no, row_no FROM regatta_results
"""

INCREMENTAL_SHEET_INGEST_SQL = SHEET_CTES + """
SELECT season, league, round_no, row_no, regatta_id, variant_id, code_key, place FROM regatta_results
"""

ASSIGN_STABLE_IDS_SQL = SHEET_CTES + f"""
, keyed AS (
  SELECT a.*, p.season, p.league, p.round_no FROM ann a JOIN paths p USING (path) WHERE p.round_no IS NOT NULL
),
keys AS (
  SELECT DISTINCT 'regatta' AS kind,
    'regaty|liga_poziom=' || league || '|rok=' || season || '|runda=' || round_no AS key_text FROM keyed
  UNION
  SELECT DISTINCT 'race', 'wyscig|liga_poziom=' || league || '|index=' || race_no || '|race=' || h
    || '|rok=' || season || '|runda=' || round_no FROM keyed WHERE role IN ('race', 'final')
  UNION
  SELECT DISTINCT 'variant', 'KLUB_WARIANT|liga_poziom=ALL|Nazwa=' || t.name || '|Skrot=' || t.code_key
  FROM keyed k JOIN team t USING (path, row_no)
)
SELECT kind, key_text, {_sid("key_text")} AS id FROM keys
"""

CLUB_VARIANT_ID_COLLISIONS_SQL = ASSIGN_STABLE_IDS_SQL.replace(
    f"SELECT kind, key_text, {_sid('key_text')} AS id FROM keys",
    f"""SELECT kind, id, count(*) AS n_keys, min(key_text) AS first_key
FROM (SELECT kind, key_text, {_sid('key_text')} AS id FROM keys)
GROUP BY kind, id HAVING count(*) >= 2""",
)

AWARD_POINTS_SQL = SHEET_CTES + """
SELECT season, league, round_no, row_no, code_key, place, points FROM points
"""

RANK_FINISHES_SQL = SHEET_CTES + """
SELECT season, league, round_no, row_no, code_key, place, rn FROM ranked
"""

SEASON_POINTS_SQL = SHEET_CTES + """
SELECT season, league, code_key, season_points, rounds FROM totals
"""

BEST_FINISHES_SQL = SHEET_CTES + """
SELECT season, league, code_key, best1, best2, best3, best4 FROM totals
"""

SEASON_STANDINGS_SQL = SHEET_CTES + """
SELECT season, league, code_key, season_points, best1, best2, best3, best4,
  row_number() OVER (PARTITION BY season, league ORDER BY season_points DESC,
    best1 ASC NULLS FIRST, best2 ASC NULLS FIRST, best3 ASC NULLS FIRST, best4 ASC NULLS FIRST,
    code_key ASC) AS season_rank
FROM totals
"""

STREAMING_SEASON_STANDINGS_SQL = SEASON_STANDINGS_SQL

CLUB_STANDINGS_SQL = SHEET_CTES + """
, team_ranks AS (
  SELECT season, league, code_key, season_points,
    row_number() OVER (PARTITION BY season, league ORDER BY season_points DESC,
      best1 ASC NULLS FIRST, best2 ASC NULLS FIRST, best3 ASC NULLS FIRST, best4 ASC NULLS FIRST,
      code_key ASC) AS season_rank
  FROM totals
),
per_club AS (
  SELECT t.season, t.league, a.club_id, count(*) AS teams, sum(t.season_points) AS season_points,
    min(t.season_rank) AS best_team_rank
  FROM team_ranks t JOIN aliases a USING (code_key)
  GROUP BY t.season, t.league, a.club_id
)
SELECT season, league, club_id, teams, season_points, best_team_rank,
  row_number() OVER (PARTITION BY season, league ORDER BY season_points DESC, best_team_rank ASC, club_id ASC) AS club_rank
FROM per_club
"""

EXTRACT_CLUB_MENTIONS_SQL = SHEET_CTES + """
SELECT path, row_no, code, code_key, name FROM mentions
"""

DISTINCT_CLUB_PAIRS_SQL = SHEET_CTES + """
SELECT code, code_key, name, n FROM pairs
"""

EXPLODE_CLUB_ALIASES_SQL = SHEET_CTES + """
SELECT club_id, code_key, name FROM aliases
"""

UNMAPPED_CLUB_CODES_SQL = SHEET_CTES + """
SELECT code_key, count(*) AS n, count(DISTINCT name) AS names FROM mentions
WHERE code_key NOT IN (SELECT code_key FROM aliases)
GROUP BY code_key
"""

PICK_VARIANT_PER_CODE_SQL = SHEET_CTES + """
SELECT code_key, first_variant_id, last_variant_id, n_variants FROM picks
"""

CLUB_NAME_CONFLICTS_SQL = SHEET_CTES + """
SELECT code_key, name, n FROM (
  SELECT code_key, name, count(*) AS n, count(*) OVER (PARTITION BY code_key) AS names
  FROM mentions GROUP BY code_key, name
) WHERE names >= 2
"""

CLUB_CODE_FREQUENCY_SQL = SHEET_CTES + """
SELECT code_key,
  coalesce(arg_max(name, (n, length(name), name)) FILTER (WHERE name <> ''), '') AS name,
  sum(n) AS n
FROM (SELECT code_key, name, count(*) AS n FROM mentions GROUP BY ALL) GROUP BY code_key
"""

BUILD_CLUB_VARIANTS_JOB_SQL = SHEET_CTES + """
SELECT code, code_key, name, club_id, variant_id FROM variants
"""

EXPORT_INSERT_STATEMENTS_SQL = SHEET_CTES + """
SELECT variant_id,
  'INSERT INTO liga_KlubWariant (ID_wariantu_klubu, Skrot, Nazwa, ID_zestawienia_klubow) VALUES ('
  || variant_id || ', ''' || replace(code, '''', '''''') || ''', ''' || replace(name, '''', '''''') || ''', '
  || coalesce(CAST(club_id AS VARCHAR), 'NULL') || ');' AS statement
FROM variants
"""

NORMALIZE_CLUB_LABELS_SQL = f"""
SELECT seq, code, name, {_code_key("code")} AS code_key, {_squish("coalesce(name, '')")} AS name_clean
FROM club_changes
"""

LOAD_CLUB_CODES_SQL = """
SELECT c.code, c.name, c.seq
FROM club_changes c JOIN (SELECT code, max(seq) AS seq FROM club_changes GROUP BY code) m USING (code, seq)
"""

APPEND_TYPED_SQL = """
SELECT seq, code, name, coalesce(length(code) > 10, false) OR coalesce(length(name) > 100, false) AS too_long
FROM club_changes
"""

COERCE_SURVEY_FIELDS_SQL = SHEET_CTES + """
SELECT sailor_id, regatta_id, code, place_int AS regatta_place, training
FROM survey_typed WHERE sailor_id IS NOT NULL AND regatta_id IS NOT NULL
"""

APPEARANCES_FROM_SURVEY_SQL = SHEET_CTES + f"""
SELECT s.sailor_id, s.regatta_id, {_code_key("s.code")} AS code_key, p.first_variant_id AS variant_id,
  s.place_int AS regatta_place, s.training
FROM survey_typed s LEFT JOIN picks p ON p.code_key = {_code_key("s.code")}
WHERE s.sailor_id IS NOT NULL AND s.regatta_id IS NOT NULL
"""

MATCH_VARIANTS_SQL = SHEET_CTES + f"""
SELECT s.sailor_ref, s.regatta_ref, {_code_key("s.code")} AS code_key, p.first_variant_id AS variant_id,
  p.first_variant_id IS NOT NULL AS known
FROM survey_answers s LEFT JOIN picks p ON p.code_key = {_code_key("s.code")}
"""

CREW_RESULTS_SQL = SHEET_CTES + """
SELECT sailor_id, regatta_id, code_key, season, league, round_no, race_label, row_no, place, penalty FROM crew
"""

SAILOR_WINS_SQL = SHEET_CTES + """
SELECT a.sailor_id,
  coalesce((SELECT count(*) FROM (SELECT DISTINCT r.season, r.league, r.round_no FROM apps x
     JOIN regatta_results r USING (regatta_id, code_key) WHERE x.sailor_id = a.sailor_id AND r.place = 1)), 0) AS regatta_wins,
  coalesce((SELECT count(*) FROM crew c WHERE c.sailor_id = a.sailor_id AND c.place = 1), 0) AS race_wins
FROM (SELECT DISTINCT sailor_id FROM apps) a
"""

CLUB_RACE_PLACES_SQL = SHEET_CTES + """
SELECT a.club_id, r.code_key, r.regatta_id, r.season, r.league, r.round_no, r.race_label, r.row_no, r.race_no, r.place
FROM race_results r JOIN aliases a USING (code_key)
"""

CLUB_SAILORS_SQL = SHEET_CTES + """
SELECT DISTINCT a.club_id, x.sailor_id, m.first_name, m.last_name
FROM apps x JOIN aliases a USING (code_key) JOIN sailor_master m ON m.sailor_id = x.sailor_id
"""

SAILOR_REGATTAS_SQL = SHEET_CTES + """
SELECT DISTINCT x.sailor_id, c.regatta_id, c.season, c.league, c.round_no, c.league || ' - Runda ' || c.round_no AS name
FROM apps x JOIN counted c USING (regatta_id)
"""

RACE_WINNER_SQL = SHEET_CTES + """
SELECT season, league, round_no, race_label,
  arg_min(race_id, (place, code_key, row_no)) AS race_id,
  arg_min(code_key, (place, code_key, row_no)) AS code_key,
  arg_min(row_no, (place, code_key, row_no)) AS row_no,
  min(place) AS place
FROM race_results WHERE place IS NOT NULL
GROUP BY season, league, round_no, race_label
"""

REGATTA_PARTICIPANTS_SQL = SHEET_CTES + """
SELECT regatta_id, count(*) AS n_sailors,
  string_agg(full_name, ', ' ORDER BY full_name) AS names
FROM (
  SELECT DISTINCT x.sailor_id, x.regatta_id,
    coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, '') AS full_name
  FROM (SELECT DISTINCT sailor_id, regatta_id FROM apps) x JOIN sailor_master m USING (sailor_id)
) GROUP BY regatta_id
"""

BEST_SAILOR_IN_CLUB_SQL = SHEET_CTES + """
SELECT club_id, season, arg_max(sailor_id, (avg_points, -sailor_id)) AS sailor_id, max(avg_points) AS avg_points
FROM (
  SELECT a.club_id, p.season, p.sailor_id, round(avg(p.points), 6) AS avg_points
  FROM sailor_pts p JOIN aliases a USING (code_key)
  GROUP BY a.club_id, p.season, p.sailor_id
) GROUP BY club_id, season
"""

BEST_BY_LEAGUE_SQL = SHEET_CTES + """
SELECT league, sailor_id, max(points) AS max_points FROM sailor_pts GROUP BY league, sailor_id
"""

NORMALIZE_PERSON_NAMES_SQL = f"""
SELECT sailor_id, {_fold("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")} AS name_key FROM sailor_master
"""

ASSIGN_NAME_IDS_SQL = f"""
SELECT name_key, {_sid("'zawodnik|name_norm=' || name_key")} AS sailor_id, count(*) AS n FROM (
  SELECT {_fold("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")} AS name_key FROM participant_entries
) GROUP BY name_key
"""

CLASSIFY_LEAGUES_SQL = f"""
SELECT event,
  CASE WHEN t LIKE '%młodzież%' OR t LIKE '%mlodziez%' THEN 'Youth'
       WHEN t LIKE '%regional%' THEN 'Ligi Regionalne – Finał'
       WHEN t LIKE '%ekstra%' THEN 'Ekstraklasa'
       WHEN (t LIKE '%1%' AND t LIKE '%liga%') OR t LIKE '%i liga%' THEN '1 Liga'
       ELSE 'Ekstraklasa' END AS league
FROM (SELECT DISTINCT event, lower({_strip("coalesce(event, '')")}) AS t FROM participant_entries)
"""

ROSTER_SAILOR_CODES_SQL = f"""
SELECT DISTINCT sailor, code, path FROM (
  SELECT {_squish("sailor")} AS sailor, {_strip("club")} AS code, path FROM roster_rows
) WHERE sailor IS NOT NULL AND sailor <> '' AND sailor <> 'nan'
"""

SCAN_ROSTERS_SQL = """
SELECT path, row_no, sailor, club, round,
  CASE WHEN ok THEN CASE WHEN lg = 'Ekstraklsa' THEN 'Ekstraklasa' ELSE lg END ELSE 'Ekstraklasa' END AS league,
  CASE WHEN ok THEN CAST(yr AS INTEGER) ELSE 2024 END AS season
FROM (
  SELECT *, regexp_full_match(fname, 'Zawodnicy_(.+)_([0-9]{4})\\.csv') AS ok,
    regexp_extract(fname, '^Zawodnicy_(.+)_([0-9]{4})\\.csv$', 1) AS lg,
    regexp_extract(fname, '^Zawodnicy_(.+)_([0-9]{4})\\.csv$', 2) AS yr
  FROM (SELECT *, string_split(path, '/')[-1] AS fname FROM roster_rows)
)
"""

BUILD_SAILOR_TABLE_SQL = f"""
SELECT first_name, last_name, name_key, {_sid("'zawodnik|name_norm=' || name_key")} AS sailor_id FROM (
  SELECT DISTINCT first_name, last_name,
    {_fold("first_name || ' ' || last_name")} AS name_key
  FROM (
    SELECT string_split(full_name, ' ')[1] AS first_name,
      CASE WHEN len(string_split(full_name, ' ')) > 1 THEN array_to_string(string_split(full_name, ' ')[2:], ' ') ELSE 'Brak' END AS last_name
    FROM (SELECT {_squish("sailor")} AS full_name FROM roster_rows WHERE sailor IS NOT NULL)
    WHERE full_name <> '' AND full_name <> 'nan'
  )
)
"""

MATCH_SAILORS_SQL = f"""
SELECT r.path, r.row_no, r.name_key, m.sailor_id, m.sailor_id IS NOT NULL AS matched
FROM (SELECT path, row_no, {_fold("sailor")} AS name_key FROM roster_rows WHERE sailor IS NOT NULL) r
LEFT JOIN (
  SELECT {_fold("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")} AS name_key, max(sailor_id) AS sailor_id
  FROM sailor_master GROUP BY 1
) m USING (name_key)
"""

FIND_DUPLICATE_KEYS_SQL = SHEET_CTES + """
SELECT 'races.race_id' AS check_name, CAST(race_id AS VARCHAR) AS key, count(*) AS n_rows
FROM races GROUP BY race_id HAVING count(*) > 1
UNION ALL
SELECT 'regattas.regatta_id', CAST(regatta_id AS VARCHAR), count(*) FROM counted GROUP BY regatta_id HAVING count(*) > 1
UNION ALL
SELECT 'regatta_results.regatta_id|variant_id', CAST(regatta_id AS VARCHAR) || '|' || CAST(variant_id AS VARCHAR), count(*)
FROM regatta_results GROUP BY regatta_id, variant_id HAVING count(*) > 1
"""

SUGGEST_SAILOR_MATCHES_SQL = f"""
WITH listed AS ({NORMALIZE_PERSON_NAMES_SQL}),
names AS (
  SELECT name_key, count(*) AS n_rows FROM ({MATCH_SAILORS_SQL}) WHERE NOT matched AND name_key <> '' GROUP BY name_key
),
near AS (
  SELECT name_key, sailor_id, distance FROM (
    SELECT n.name_key, l.sailor_id, levenshtein(n.name_key, l.name_key) AS distance FROM names n, listed l
  ) WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY name_key)
)
SELECT name_key, sailor_id, distance, n_rows FROM names LEFT JOIN near USING (name_key)
"""

TEAM_HEAD_TO_HEAD_SQL = SHEET_CTES + """,
placed AS (
  SELECT season, league, round_no, race_label, code_key, min(place) AS place FROM race_results
  WHERE NOT imputed AND code_key <> '' GROUP BY ALL
)
SELECT season, league, a.code_key AS team_a, b.code_key AS team_b, count(*) AS n_races,
  count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE a.place > b.place) AS b_ahead,
  count(*) FILTER (WHERE a.place = b.place) AS level
FROM placed a JOIN placed b USING (season, league, round_no, race_label) WHERE a.code_key < b.code_key
GROUP BY ALL
"""

SHEET_CORRECTIONS_SQL = SHEET_CTES + f""",
texts AS (
  SELECT a.path, t.code_key, CASE WHEN role = 'place' THEN 'place' ELSE h END AS label,
    string_agg({_strip("value")}, '|' ORDER BY a.row_no, a.col_no) AS text
  FROM ann a JOIN team t USING (path, row_no) WHERE role IN ('place', 'race', 'final') GROUP BY ALL
),
rivals AS (
  SELECT path, best, season, league, round_no FROM catalog WHERE round_no IS NOT NULL AND has_code AND path <> best
)
SELECT path, code_key, label, season, league, round_no, value, counted_value FROM (
  SELECT r.path, t.code_key, t.label, r.season, r.league, r.round_no,
    max(CASE WHEN t.path = r.path THEN t.text END) AS value, max(CASE WHEN t.path = r.best THEN t.text END) AS counted_value
  FROM rivals r JOIN texts t ON t.path IN (r.path, r.best) GROUP BY ALL
) WHERE value IS DISTINCT FROM counted_value
"""

AUDIT_SHEET_TOTALS_SQL = SHEET_CTES + """,
scored_rows AS (
  SELECT season, league, round_no, row_no, code_key, CAST(sum(place) AS DECIMAL(12,2)) AS scored_total FROM race_results GROUP BY ALL
),
totals_written AS (
  SELECT c.season, c.league, c.round_no, a.row_no,
    TRY_CAST(regexp_extract(a.value, '([0-9]+(\\.[0-9]+)?)', 1) AS DECIMAL(12,2)) AS written_total
  FROM ann a JOIN counted c USING (path)
  WHERE a.h = 'Σ' AND a.col_no = (SELECT min(b.col_no) FROM ann b WHERE b.path = a.path AND b.h = 'Σ')
),
judged AS (
  SELECT s.*, w.written_total, p.place AS written_place,
    (SELECT 1 + count(*) FROM scored_rows o WHERE (o.season, o.league, o.round_no) = (s.season, s.league, s.round_no) AND o.scored_total < s.scored_total) AS first_place,
    (SELECT count(*) FROM scored_rows o WHERE (o.season, o.league, o.round_no) = (s.season, s.league, s.round_no) AND o.scored_total <= s.scored_total) AS last_place
  FROM scored_rows s LEFT JOIN totals_written w USING (season, league, round_no, row_no)
  LEFT JOIN regatta_results p USING (season, league, round_no, row_no)
),
found AS (
  SELECT *, coalesce(written_total <> scored_total, false) AS total_wrong,
    coalesce(written_place NOT BETWEEN first_place AND last_place, false) AS place_wrong
  FROM judged
)
SELECT season, league, round_no, row_no, code_key, written_total, scored_total, written_place, first_place, last_place, total_wrong, place_wrong
FROM found WHERE total_wrong OR place_wrong
"""

ORACLE_SQL = {
    "scan_result_tree": SCAN_RESULT_TREE_SQL,
    "classify_sheet_columns": CLASSIFY_SHEET_COLUMNS_SQL,
    "sheet_max_place": SHEET_MAX_PLACE_SQL,
    "score_race_cells": SCORE_RACE_CELLS_SQL,
    "unpivot_race_cells": UNPIVOT_RACE_CELLS_SQL,
    "conform_headers": CONFORM_HEADERS_SQL,
    "round_sheet_conflicts": ROUND_SHEET_CONFLICTS_SQL,
    "build_regattas": BUILD_REGATTAS_SQL,
    "regatta_catalog": REGATTA_CATALOG_SQL,
    "build_races": BUILD_RACES_SQL,
    "build_race_results": BUILD_RACE_RESULTS_SQL,
    "build_regatta_results": BUILD_REGATTA_RESULTS_SQL,
    "merge_regatta_results": MERGE_REGATTA_RESULTS_SQL,
    "incremental_sheet_ingest": INCREMENTAL_SHEET_INGEST_SQL,
    "assign_stable_ids": ASSIGN_STABLE_IDS_SQL,
    "club_variant_id_collisions": CLUB_VARIANT_ID_COLLISIONS_SQL,
    "award_points": AWARD_POINTS_SQL,
    "rank_finishes": RANK_FINISHES_SQL,
    "season_points": SEASON_POINTS_SQL,
    "best_finishes": BEST_FINISHES_SQL,
    "season_standings": SEASON_STANDINGS_SQL,
    "streaming_season_standings": STREAMING_SEASON_STANDINGS_SQL,
    "club_standings": CLUB_STANDINGS_SQL,
    "extract_club_mentions": EXTRACT_CLUB_MENTIONS_SQL,
    "distinct_club_pairs": DISTINCT_CLUB_PAIRS_SQL,
    "explode_club_aliases": EXPLODE_CLUB_ALIASES_SQL,
    "unmapped_club_codes": UNMAPPED_CLUB_CODES_SQL,
    "pick_variant_per_code": PICK_VARIANT_PER_CODE_SQL,
    "club_name_conflicts": CLUB_NAME_CONFLICTS_SQL,
    "club_code_frequency": CLUB_CODE_FREQUENCY_SQL,
    "build_club_variants_job": BUILD_CLUB_VARIANTS_JOB_SQL,
    "export_insert_statements": EXPORT_INSERT_STATEMENTS_SQL,
    "normalize_club_labels": NORMALIZE_CLUB_LABELS_SQL,
    "load_club_codes": LOAD_CLUB_CODES_SQL,
    "append_typed": APPEND_TYPED_SQL,
    "coerce_survey_fields": COERCE_SURVEY_FIELDS_SQL,
    "appearances_from_survey": APPEARANCES_FROM_SURVEY_SQL,
    "match_variants": MATCH_VARIANTS_SQL,
    "crew_results": CREW_RESULTS_SQL,
    "sailor_wins": SAILOR_WINS_SQL,
    "club_race_places": CLUB_RACE_PLACES_SQL,
    "club_sailors": CLUB_SAILORS_SQL,
    "sailor_regattas": SAILOR_REGATTAS_SQL,
    "race_winner": RACE_WINNER_SQL,
    "regatta_participants": REGATTA_PARTICIPANTS_SQL,
    "best_sailor_in_club": BEST_SAILOR_IN_CLUB_SQL,
    "best_by_league": BEST_BY_LEAGUE_SQL,
    "normalize_person_names": NORMALIZE_PERSON_NAMES_SQL,
    "assign_name_ids": ASSIGN_NAME_IDS_SQL,
    "classify_leagues": CLASSIFY_LEAGUES_SQL,
    "roster_sailor_codes": ROSTER_SAILOR_CODES_SQL,
    "scan_rosters": SCAN_ROSTERS_SQL,
    "build_sailor_table": BUILD_SAILOR_TABLE_SQL,
    "match_sailors": MATCH_SAILORS_SQL,
    "suggest_sailor_matches": SUGGEST_SAILOR_MATCHES_SQL,
    "team_head_to_head": TEAM_HEAD_TO_HEAD_SQL,
    "sheet_corrections": SHEET_CORRECTIONS_SQL,
    "audit_sheet_totals": AUDIT_SHEET_TOTALS_SQL,
}
