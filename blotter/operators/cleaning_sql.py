"""SQL (DuckDB dialect) stating what these jobs return: the cleaning queries.

Each constant is a complete query over the raw table ``crime_reports``; the
tests run it in DuckDB and compare it with the Spark operators.  The ``*_CTE``
strings are building blocks that the other SQL definitions reuse.
"""

# Unicode White_Space characters as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = "('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'n/a')"
_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _tok(c: str) -> str:
    return f'CASE WHEN "{c}" IN {_TOKENS} THEN NULL ELSE "{c}" END'


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_tok(c)}, '{_NUMBER}') "
            f"THEN CAST({_tok(c)} AS DOUBLE) END")


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse(e: str) -> str:
    return f"CASE WHEN regexp_full_match({e}, '{_TS}') THEN try_strptime({e}, '%Y-%m-%d %H:%M:%S') END"


def typed_select(table: str, extra: str = "") -> str:
    """SELECT of the nine typed raw columns of a raw table (after ``extra`` columns)."""
    lead = f"{extra}, " if extra else ""
    return f"""SELECT {lead}{_tok('Dates')} AS dates, {_tok('Category')} AS category,
        {_tok('Descript')} AS descript, {_tok('DayOfWeek')} AS dayofweek,
        {_tok('PdDistrict')} AS pddistrict, {_tok('Resolution')} AS resolution,
        {_tok('Address')} AS address, {_num('X')} AS x, {_num('Y')} AS y
    FROM {table}"""


RAW_COLUMNS_SQL = "dates, category, descript, dayofweek, pddistrict, resolution, address, x, y"

REASON_SQL = f"""CASE WHEN dates IS NULL THEN 'missing_date'
        WHEN pddistrict IS NULL THEN 'missing_district'
        WHEN x IS NULL OR y IS NULL OR NOT (x BETWEEN -123.0 AND -122.3 AND y BETWEEN 37.6 AND 37.9) THEN 'outside_box'
        WHEN {_parse('dates')} IS NULL THEN 'bad_date' END"""

# typed: the raw table typed; groups: distinct typed rows with copies and reason.
TRIAGE_CTE = f"""typed AS ({typed_select('crime_reports')}),
groups AS (
    SELECT {RAW_COLUMNS_SQL}, count(*) AS copies, {REASON_SQL} AS reason
    FROM typed GROUP BY ALL
)"""


def clean_select(source: str, extra: str = "") -> str:
    """SELECT of the clean columns (then ``extra``) from typed rows that passed every check."""
    ts = f"CAST({_parse('dates')} AS TIMESTAMP)"
    tail = f", {extra}" if extra else ""
    return f"""SELECT {ts} AS dates,
        upper({_strip('category')}) AS category, descript,
        upper(substr({_strip('dayofweek')}, 1, 1)) || lower(substr({_strip('dayofweek')}, 2)) AS dayofweek,
        upper({_strip('pddistrict')}) AS pddistrict, upper({_strip('resolution')}) AS resolution,
        address, x, y,
        CAST(year({ts}) AS INTEGER) AS year, CAST(month({ts}) AS INTEGER) AS month,
        CAST(hour({ts}) AS INTEGER) AS hour,
        CAST(date_trunc('week', {ts}) AS DATE) AS week_start{tail}
    FROM {source}"""


# clean: the clean incident table, usable as a CTE by the other SQL definitions.
CLEAN_CTE = f"""{TRIAGE_CTE},
clean AS ({clean_select("groups WHERE reason IS NULL")})"""

CLEAN_INCIDENTS_SQL = f"""WITH {CLEAN_CTE}
SELECT * FROM clean"""

REJECTED_REPORTS_SQL = f"""WITH {TRIAGE_CTE}
SELECT {RAW_COLUMNS_SQL}, reason FROM groups WHERE reason IS NOT NULL
UNION ALL
SELECT {RAW_COLUMNS_SQL}, 'duplicate' AS reason
FROM groups, range(copies - 1) WHERE copies > 1"""

CLEANING_AUDIT_SQL = f"""WITH {TRIAGE_CTE}
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS raw_rows,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates_removed,
    CAST(count(*) FILTER (WHERE reason IN ('missing_date', 'missing_district')) AS BIGINT) AS missing_removed,
    CAST(count(*) FILTER (WHERE reason = 'outside_box') AS BIGINT) AS outside_box_removed,
    CAST(count(*) FILTER (WHERE reason = 'bad_date') AS BIGINT) AS bad_date_removed,
    CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean_rows
FROM groups"""

DUPLICATE_REPORTS_SQL = f"""WITH {TRIAGE_CTE}
SELECT {RAW_COLUMNS_SQL}, copies FROM groups WHERE copies >= 2"""

READ_INCIDENT_CSV_SQL = f"""{typed_select('crime_reports')}"""

def grid_points_select(table: str) -> str:
    """SELECT of the grid job's four columns from a raw table."""
    return f"""SELECT {_parse(_tok('Dates'))} AS date,
    {_tok('Category')} AS crime_type, {_num('X')} AS longitude, {_num('Y')} AS latitude
FROM {table}"""


GRID_POINTS_SQL = grid_points_select("crime_reports")
