"""Reference SQL for the jobs, written independently of the DataFrame code.

Each constant is a complete query over the input tables registered as views
under their own names (``activity``, ``calling_codes``, ``name_pool``,
``documents``), in a portable SQL dialect that DuckDB runs. The tests run
them and compare their results with the Spark jobs; they state each result
from scratch (naive join-then-sum for the gold totals, prefix matching with
``starts_with`` for countries), so they check the Spark plans rather than
repeat them.
"""

from __future__ import annotations

_DRAW = "('0x' || substr(md5({text}), 1, 8))::BIGINT"


def _draw(text: str) -> str:
    return _DRAW.format(text=text)


_R = _draw("'impute|42|' || CAST(GridID AS VARCHAR) || '|' || CAST(TimeInterval AS VARCHAR)") + " % 10000"

# The code a row of code 0 gets: 48, 49, 30, 33 or 32 by r = d mod 10000.
_IMPUTED = f"""CAST(CASE WHEN countrycode = 0 THEN
                CASE WHEN {_R} < 2000 THEN 48 WHEN {_R} < 5200 THEN 49 WHEN {_R} < 8080 THEN 30
                     WHEN {_R} < 9616 THEN 33 ELSE 32 END
              ELSE countrycode END AS INTEGER)"""

# Shared layers: bronze, the name pool, keys, names, code countries, tourists.
_BASE = f"""
WITH bronze AS (
  SELECT GridID, TimeInterval,
         {_IMPUTED} AS countrycode,
         CASE WHEN smsin IS NULL OR isnan(smsin) THEN 0.0 ELSE smsin END AS smsin,
         CASE WHEN smsout IS NULL OR isnan(smsout) THEN 0.0 ELSE smsout END AS smsout,
         CASE WHEN callin IS NULL OR isnan(callin) THEN 0.0 ELSE callin END AS callin,
         CASE WHEN callout IS NULL OR isnan(callout) THEN 0.0 ELSE callout END AS callout,
         CASE WHEN internet IS NULL OR isnan(internet) THEN 0.0 ELSE internet END AS internet,
         file_name, received_at
  FROM activity
),
keyed AS (
  SELECT *, CAST(GridID AS VARCHAR) || '_' || CAST(countrycode AS VARCHAR) AS k
  FROM bronze WHERE GridID IS NOT NULL AND countrycode IS NOT NULL
),
pool AS (
  SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name_id) - 1 AS idx,
         count(*) OVER (PARTITION BY kind) AS n
  FROM name_pool
),
keys AS (SELECT DISTINCT k, GridID, countrycode FROM keyed),
names AS (
  SELECT keys.k, keys.GridID, keys.countrycode, f.name AS first_name, l.name AS last_name
  FROM keys
  JOIN pool f ON f.kind = 'first' AND f.idx = {_draw("'first|42|' || keys.k")} % f.n
  JOIN pool l ON l.kind = 'last' AND l.idx = {_draw("'last|42|' || keys.k")} % l.n
),
all_codes AS (SELECT DISTINCT calling_code FROM calling_codes WHERE calling_code IS NOT NULL),
main_codes AS (SELECT DISTINCT calling_code, country FROM calling_codes WHERE main_region),
code_country AS (
  SELECT c.code, ac.calling_code AS matched_code, m.country
  FROM (SELECT DISTINCT countrycode AS code FROM bronze WHERE countrycode IS NOT NULL) c
  LEFT JOIN all_codes ac ON starts_with(CAST(c.code AS VARCHAR), CAST(ac.calling_code AS VARCHAR))
  LEFT JOIN main_codes m ON m.calling_code = ac.calling_code
),
tourist AS (
  SELECT names.k AS GridID_countrycode, first_name, last_name, cc.country, names.countrycode
  FROM names LEFT JOIN code_country cc ON cc.code = names.countrycode
),
keyed_country AS (
  SELECT keyed.*, cc.country FROM keyed LEFT JOIN code_country cc ON cc.code = keyed.countrycode
)
"""

_MEASURES = "smsin, smsout, callin, callout, internet"
_ACTIVITY_COLS = "GridID, TimeInterval, countrycode, " + _MEASURES + ", file_name, received_at"


def _q(body: str) -> str:
    return _BASE + body


def _local(ms: str) -> str:
    return f"(make_timestamptz(({ms}) * 1000) AT TIME ZONE 'Europe/Rome')"


def _instant(ms: str) -> str:
    return f"make_timestamptz(({ms}) * 1000)"


WORD_COUNT = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL) t
GROUP BY word
"""

WORD_COUNT_JVM = """
WITH d AS (SELECT text, rtrim(text, ' ') AS t FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(t, ' ')) AS word FROM d WHERE NOT (length(text) > 0 AND length(t) = 0)) w
GROUP BY word
"""

WORD_TOKENS = """
SELECT doc_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position, unnest(parts) AS word
FROM (SELECT doc_id, string_split(text, ' ') AS parts FROM documents WHERE text IS NOT NULL) d
"""

BRONZE_ACTIVITY = _q(f"SELECT {_ACTIVITY_COLS} FROM bronze")

IMPUTE_COUNTRY_CODE = f"""
SELECT GridID, TimeInterval, {_IMPUTED} AS countrycode, {_MEASURES}, file_name, received_at FROM activity
"""

FILL_MEASURES = f"""
SELECT GridID, TimeInterval, countrycode,
       CASE WHEN smsin IS NULL OR isnan(smsin) THEN 0.0 ELSE smsin END AS smsin,
       CASE WHEN smsout IS NULL OR isnan(smsout) THEN 0.0 ELSE smsout END AS smsout,
       CASE WHEN callin IS NULL OR isnan(callin) THEN 0.0 ELSE callin END AS callin,
       CASE WHEN callout IS NULL OR isnan(callout) THEN 0.0 ELSE callout END AS callout,
       CASE WHEN internet IS NULL OR isnan(internet) THEN 0.0 ELSE internet END AS internet,
       file_name, received_at
FROM activity
"""

IMPUTED_CODE_SHARES = f"""
SELECT {_IMPUTED} AS imputed_code, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM activity WHERE countrycode = 0 GROUP BY 1
"""

SAMPLE_ACTIVITY = f"""
SELECT {_ACTIVITY_COLS} FROM activity
WHERE {_draw("'sample|42|' || CAST(GridID AS VARCHAR) || '|' || CAST(TimeInterval AS VARCHAR) || '|' || coalesce(CAST(countrycode AS VARCHAR), '')")}
      < 0.01 * 4294967296
"""

_REASON = """
CASE WHEN GridID IS NULL OR GridID < 1 OR GridID > 10000 THEN 'bad_cell'
     WHEN TimeInterval IS NULL OR TimeInterval % 600000 <> 0 OR TimeInterval < 946684800000
          OR TimeInterval > epoch_ms(received_at) THEN 'bad_time'
     WHEN countrycode IS NULL OR countrycode < 0 THEN 'bad_code'
     WHEN coalesce(smsin < 0 OR smsin = 'Infinity'::DOUBLE, false)
       OR coalesce(smsout < 0 OR smsout = 'Infinity'::DOUBLE, false)
       OR coalesce(callin < 0 OR callin = 'Infinity'::DOUBLE, false)
       OR coalesce(callout < 0 OR callout = 'Infinity'::DOUBLE, false)
       OR coalesce(internet < 0 OR internet = 'Infinity'::DOUBLE, false) THEN 'bad_measure'
END"""

ACTIVITY_QUARANTINE = f"""
SELECT * FROM (SELECT {_ACTIVITY_COLS}, {_REASON} AS reason FROM activity) q WHERE reason IS NOT NULL
"""

_LATEST_ORDER = """received_at DESC, file_name DESC,
  internet DESC NULLS LAST, smsin DESC NULLS LAST, smsout DESC NULLS LAST,
  callin DESC NULLS LAST, callout DESC NULLS LAST"""

ACTIVITY_LATEST = f"""
SELECT {_ACTIVITY_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY GridID, TimeInterval, countrycode ORDER BY {_LATEST_ORDER}) AS rn
  FROM activity) t
WHERE rn = 1
"""

BRONZE_ACTIVITY_CLEAN = f"""
WITH valid AS (SELECT * FROM activity WHERE ({_REASON}) IS NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY GridID, TimeInterval, countrycode ORDER BY {_LATEST_ORDER}) AS rn
    FROM valid) t WHERE rn = 1)
SELECT GridID, TimeInterval, {_IMPUTED} AS countrycode,
       CASE WHEN smsin IS NULL OR isnan(smsin) THEN 0.0 ELSE smsin END AS smsin,
       CASE WHEN smsout IS NULL OR isnan(smsout) THEN 0.0 ELSE smsout END AS smsout,
       CASE WHEN callin IS NULL OR isnan(callin) THEN 0.0 ELSE callin END AS callin,
       CASE WHEN callout IS NULL OR isnan(callout) THEN 0.0 ELSE callout END AS callout,
       CASE WHEN internet IS NULL OR isnan(internet) THEN 0.0 ELSE internet END AS internet,
       file_name, received_at
FROM latest
"""

DUPLICATE_ACTIVITY_KEYS = f"""
SELECT GridID, TimeInterval, countrycode, count(*) AS copies,
       count(DISTINCT ({_MEASURES})) AS versions, count(DISTINCT file_name) AS files
FROM activity GROUP BY GridID, TimeInterval, countrycode HAVING count(*) > 1
"""

LATE_ACTIVITY_ROWS = f"""
SELECT * FROM (
  SELECT {_ACTIVITY_COLS}, (epoch_ms(received_at) - (TimeInterval + 600000)) / 3600000.0 AS lag_hours
  FROM activity) t
WHERE lag_hours > 30
"""

DELIVERY_FILE_SUMMARY = """
SELECT file_name, min(received_at) AS received_at, count(*) AS rows,
       min(TimeInterval) AS first_interval, max(TimeInterval) AS last_interval,
       count(DISTINCT GridID) AS cells,
       count(*) FILTER (WHERE countrycode IS NULL) AS null_code_rows,
       count(*) FILTER (WHERE countrycode = 0) AS unknown_code_rows
FROM activity GROUP BY file_name
"""

TOURIST_KEYS = _q(
    "SELECT k AS GridID_countrycode, GridID, countrycode, count(*) AS bronze_rows FROM keyed GROUP BY k, GridID, countrycode"
)

TOURIST_NAMES = _q("SELECT k AS GridID_countrycode, first_name, last_name FROM names")

TOURIST_COUNTRY = _q("SELECT GridID_countrycode, first_name, last_name, country FROM tourist")

NAMES_PER_RECORD = _q(
    """SELECT n.k AS GridID_countrycode, n.first_name, n.last_name
FROM bronze b LEFT JOIN names n ON n.GridID = b.GridID AND n.countrycode = b.countrycode"""
)

TOURIST_PER_RECORD = _q(
    """SELECT t.GridID_countrycode, t.first_name, t.last_name, t.country
FROM bronze b LEFT JOIN tourist t
  ON t.GridID_countrycode = CAST(b.GridID AS VARCHAR) || '_' || CAST(b.countrycode AS VARCHAR)"""
)

CALLING_CODE_COUNTRY = _q(
    """SELECT b.countrycode, cc.matched_code, cc.country, count(*) AS bronze_rows
FROM bronze b JOIN code_country cc ON cc.code = b.countrycode
GROUP BY b.countrycode, cc.matched_code, cc.country"""
)

UNKNOWN_CALLING_CODES = _q(
    """SELECT b.countrycode,
       CASE WHEN cc.matched_code IS NOT NULL THEN 'non_geographic' ELSE 'unassigned' END AS reason,
       count(*) AS bronze_rows, count(DISTINCT b.GridID) AS tourist_keys
FROM bronze b JOIN code_country cc ON cc.code = b.countrycode
WHERE cc.country IS NULL
GROUP BY b.countrycode, cc.matched_code"""
)

INTERNET_USAGE = _q(
    """SELECT CAST(GridID AS VARCHAR) || '_' || CAST(countrycode AS VARCHAR) AS GridID_countrycode,
       TimeInterval, internet AS InternetCDR, internet * 5 AS InternetTransfer FROM bronze"""
)

INTERNET_USAGE_TIMED = _q(
    f"""SELECT CAST(GridID AS VARCHAR) || '_' || CAST(countrycode AS VARCHAR) AS GridID_countrycode,
       {_instant("TimeInterval")} AS TimeInterval, internet AS InternetCDR, internet * 5 AS InternetTransfer
FROM bronze"""
)

MOBILE_USAGE = _q(
    """SELECT CAST(GridID AS VARCHAR) || '_' || CAST(countrycode AS VARCHAR) AS GridID_countrycode,
       TimeInterval, smsin AS SmsInCDR, smsout AS SmsOutCDR, callin AS CallInCDR, callout AS CallOutCDR
FROM bronze"""
)

# Gold totals by the naive route: join the distinct tourist table with the
# per-row usage and sum.
INTERNET_PER_TOURIST = _q(
    """SELECT t.GridID_countrycode, t.first_name, t.last_name, t.country, sum(u.internet) AS total_internet_usage
FROM tourist t JOIN keyed u ON u.k = t.GridID_countrycode
GROUP BY t.GridID_countrycode, t.first_name, t.last_name, t.country"""
)

MOBILE_PER_TOURIST = _q(
    """SELECT t.GridID_countrycode, t.first_name, t.last_name, t.country,
       sum(u.smsin) AS total_sms_in, sum(u.smsout) AS total_sms_out,
       sum(u.callin) AS total_call_in, sum(u.callout) AS total_call_out
FROM tourist t JOIN keyed u ON u.k = t.GridID_countrycode
GROUP BY t.GridID_countrycode, t.first_name, t.last_name, t.country"""
)

# Fan-out: one tourist row per bronze row, joined to the usage rows.
_PER_RECORD_TOURIST = """, per_record AS (
  SELECT t.* FROM keyed b JOIN tourist t ON t.GridID_countrycode = b.k)
"""

INTERNET_PER_TOURIST_FANOUT = _q(
    _PER_RECORD_TOURIST
    + """SELECT t.GridID_countrycode, t.first_name, t.last_name, t.country, sum(u.internet) AS total_internet_usage
FROM per_record t JOIN keyed u ON u.k = t.GridID_countrycode
GROUP BY t.GridID_countrycode, t.first_name, t.last_name, t.country"""
)

MOBILE_PER_TOURIST_FANOUT = _q(
    _PER_RECORD_TOURIST
    + """SELECT t.GridID_countrycode, t.first_name, t.last_name, t.country,
       sum(u.smsin) AS total_sms_in, sum(u.smsout) AS total_sms_out,
       sum(u.callin) AS total_call_in, sum(u.callout) AS total_call_out
FROM per_record t JOIN keyed u ON u.k = t.GridID_countrycode
GROUP BY t.GridID_countrycode, t.first_name, t.last_name, t.country"""
)

INTERNET_TRANSFER_PER_TOURIST = _q(
    """SELECT t.GridID_countrycode, t.country, sum(u.internet * 5) AS total_internet_transfer
FROM tourist t JOIN keyed u ON u.k = t.GridID_countrycode
GROUP BY t.GridID_countrycode, t.country"""
)

_SUMMARY = """, summary AS (
  SELECT t.GridID_countrycode, t.first_name, t.last_name, t.country, count(*) AS records,
         sum(u.smsin) AS total_sms_in, sum(u.smsout) AS total_sms_out,
         sum(u.callin) AS total_call_in, sum(u.callout) AS total_call_out,
         sum(u.internet) AS total_internet_usage
  FROM tourist t JOIN keyed u ON u.k = t.GridID_countrycode
  GROUP BY t.GridID_countrycode, t.first_name, t.last_name, t.country)
"""

_MOBILE_ACTIVE = "(total_sms_in > 0 OR total_sms_out > 0 OR total_call_in > 0 OR total_call_out > 0)"

TOURIST_USAGE_SUMMARY = _q(_SUMMARY + "SELECT * FROM summary")

COUNTRY_COUNT = _q(_SUMMARY + "SELECT country, count(*) AS count FROM summary GROUP BY country")

USAGE_PERCENT = _q(
    _SUMMARY
    + f"""SELECT 'mobile' AS service, count(*) AS total_users,
       count(*) FILTER (WHERE {_MOBILE_ACTIVE}) AS active_users,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {_MOBILE_ACTIVE}) / count(*) END AS percent
FROM summary
UNION ALL
SELECT 'internet', count(*), count(*) FILTER (WHERE total_internet_usage > 0),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE total_internet_usage > 0) / count(*) END
FROM summary"""
)

USAGE_PERCENT_REPORT = _q(
    _SUMMARY
    + f""", counts AS (
  SELECT 'mobile' AS service, count(*) AS t, count(*) FILTER (WHERE {_MOBILE_ACTIVE}) AS a FROM summary
  UNION ALL
  SELECT 'internet', count(*), count(*) FILTER (WHERE total_internet_usage > 0) FROM summary)
SELECT service,
       CASE WHEN t > 0 THEN
         CAST(((20000 * a + t) // (2 * t)) // 100 AS VARCHAR) || '.' ||
         lpad(CAST(((20000 * a + t) // (2 * t)) % 100 AS VARCHAR), 2, '0') || '%' END AS percent_text
FROM counts"""
)

ACTIVE_MOBILE_USERS = _q(
    _SUMMARY
    + f"""SELECT GridID_countrycode, first_name, last_name, country,
       total_sms_in, total_sms_out, total_call_in, total_call_out
FROM summary WHERE {_MOBILE_ACTIVE}"""
)

ACTIVE_INTERNET_USERS = _q(
    _SUMMARY
    + """SELECT GridID_countrycode, first_name, last_name, country, total_internet_usage
FROM summary WHERE total_internet_usage > 0"""
)

_DETAIL_HEAD = f"""SELECT b.GridID, {_instant("b.TimeInterval")} AS TimeInterval, t.first_name AS Name,
       t.last_name AS Surname, t.country AS Country, b.countrycode AS CountryCode,"""

INTERNET_DETAIL = _q(
    _DETAIL_HEAD
    + """ b.internet AS InternetCDR, b.internet * 5 AS InternetTransfer
FROM keyed b JOIN tourist t ON t.GridID_countrycode = b.k"""
)

MOBILE_DETAIL = _q(
    _DETAIL_HEAD
    + """ b.smsin AS SmsinCDR, b.smsout AS SmsoutCDR, b.callin AS CallinCDR, b.callout AS CalloutCDR
FROM keyed b JOIN tourist t ON t.GridID_countrycode = b.k"""
)


def _distribution(value: str) -> str:
    return _q(
        _SUMMARY
        + f"""SELECT country, count(*) AS tourists, avg({value}) AS mean, min({value}) AS min,
       quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
       quantile_cont({value}, 0.75) AS q3, max({value}) AS max
FROM summary GROUP BY country"""
    )


INTERNET_DISTRIBUTION_BY_COUNTRY = _distribution("total_internet_usage")

MOBILE_DISTRIBUTION_BY_COUNTRY = _distribution("(total_sms_in + total_sms_out + total_call_in + total_call_out)")

COUNTRY_USAGE_TOTALS = _q(
    _SUMMARY
    + """SELECT country, count(*) AS tourists, sum(total_sms_in) AS sms_in, sum(total_sms_out) AS sms_out,
       sum(total_call_in) AS call_in, sum(total_call_out) AS call_out, sum(total_internet_usage) AS internet
FROM summary GROUP BY country"""
)

COUNTRY_SERVICE_ADOPTION = _q(
    _SUMMARY
    + f"""SELECT country, count(*) AS tourists,
       count(*) FILTER (WHERE {_MOBILE_ACTIVE}) AS mobile_active,
       count(*) FILTER (WHERE total_internet_usage > 0) AS internet_active,
       100.0 * count(*) FILTER (WHERE {_MOBILE_ACTIVE}) / count(*) AS mobile_percent,
       100.0 * count(*) FILTER (WHERE total_internet_usage > 0) / count(*) AS internet_percent
FROM summary GROUP BY country"""
)

CELL_USAGE_TOTALS = _q(
    """SELECT GridID, count(*) AS records, count(DISTINCT countrycode) AS codes,
       sum(smsin) AS sms_in, sum(smsout) AS sms_out, sum(callin) AS call_in, sum(callout) AS call_out,
       sum(internet) AS internet,
       CASE WHEN sum(internet) <> 0 THEN
         sum(CASE WHEN countrycode IS NOT NULL AND countrycode <> 39 THEN internet ELSE 0.0 END) / sum(internet)
       END AS foreign_internet_share
FROM bronze GROUP BY GridID"""
)

DAILY_USAGE_PER_TOURIST = _q(
    f"""SELECT k AS GridID_countrycode, CAST({_local("TimeInterval")} AS DATE) AS day, count(*) AS records,
       sum(smsin) AS sms_in, sum(smsout) AS sms_out, sum(callin) AS call_in, sum(callout) AS call_out,
       sum(internet) AS internet
FROM keyed GROUP BY 1, 2"""
)

HOURLY_ACTIVITY_BY_COUNTRY = _q(
    f"""SELECT country, {_instant("TimeInterval - ((TimeInterval % 3600000) + 3600000) % 3600000")} AS hour_start,
       count(DISTINCT k) AS tourists, count(*) AS records,
       sum(smsin) AS sms_in, sum(smsout) AS sms_out, sum(callin) AS call_in, sum(callout) AS call_out,
       sum(internet) AS internet
FROM keyed_country GROUP BY 1, 2"""
)

HOUR_OF_DAY_PROFILE = _q(
    f"""SELECT country, CAST(hour({_local("TimeInterval")}) AS INTEGER) AS hour_of_day, count(*) AS records,
       avg(internet) AS mean_internet, avg(smsin + smsout + callin + callout) AS mean_sms_call
FROM keyed_country GROUP BY 1, 2"""
)

_SPAN = f""", span AS (
  SELECT k AS GridID_countrycode, countrycode, min(TimeInterval) AS first_ms,
         {_instant("min(TimeInterval)")} AS first_seen, {_instant("max(TimeInterval)")} AS last_seen,
         count(DISTINCT TimeInterval) AS intervals,
         count(DISTINCT TimeInterval) FILTER (WHERE smsin > 0 OR smsout > 0 OR callin > 0 OR callout > 0 OR internet > 0)
           AS active_intervals,
         count(DISTINCT CAST({_local("TimeInterval")} AS DATE)) AS days
  FROM keyed GROUP BY k, countrycode)
"""

TOURIST_ACTIVITY_SPAN = _q(
    _SPAN + "SELECT GridID_countrycode, first_seen, last_seen, intervals, active_intervals, days FROM span"
)

TOURISTS_PRESENT_PER_DAY = _q(
    f"""SELECT country, CAST({_local("TimeInterval")} AS DATE) AS day, count(DISTINCT k) AS tourists,
       count(*) AS records
FROM keyed_country GROUP BY 1, 2"""
)

ARRIVALS_PER_DAY = _q(
    _SPAN
    + f"""SELECT cc.country, CAST({_local("s.first_ms")} AS DATE) AS day, count(*) AS new_tourists
FROM span s LEFT JOIN code_country cc ON cc.code = s.countrycode GROUP BY 1, 2"""
)

TOP_COUNTRIES_BY_TOURISTS = _q(
    _SUMMARY
    + """SELECT CAST(rank AS INTEGER) AS rank, country, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, country ASC) AS rank, country, count
  FROM (SELECT country, count(*) AS count FROM summary WHERE country IS NOT NULL GROUP BY country) c) r
WHERE rank <= 10"""
)

TOP_TOURISTS_PER_COUNTRY = _q(
    _SUMMARY
    + """SELECT country, CAST(rank AS INTEGER) AS rank, GridID_countrycode, first_name, last_name, total_internet_usage
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_internet_usage DESC, GridID_countrycode ASC) AS rank
      FROM summary WHERE country IS NOT NULL) r
WHERE rank <= 3"""
)

FEED_COMPLETENESS = f"""
WITH v AS (SELECT DISTINCT GridID, TimeInterval FROM activity WHERE ({_REASON}) IS NULL),
d AS (SELECT GridID, CAST({_local("TimeInterval")} AS DATE) AS day, count(*) AS intervals FROM v GROUP BY 1, 2),
e AS (SELECT *, CAST((epoch_ms(CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Rome')
                      - epoch_ms(CAST(day AS TIMESTAMP) AT TIME ZONE 'Europe/Rome')) / 600000 AS BIGINT) AS expected
      FROM d)
SELECT GridID, day, intervals, expected AS expected_intervals, expected - intervals AS missing_intervals,
       intervals / expected AS completeness
FROM e
"""

CELL_HOURLY_RHYTHM = _q(
    f"""SELECT GridID, CAST(hour({_local("TimeInterval")}) AS INTEGER) AS hour_of_day, count(*) AS records,
       avg(internet) AS mean_internet, avg(smsin + smsout + callin + callout) AS mean_sms_call
FROM bronze GROUP BY 1, 2"""
)

# Final windows of the hourly per-cell internet stream: rows received at most
# 48 hours after their UTC hour ended, per cell and hour.
HOURLY_CELL_INTERNET = _q(
    f"""SELECT GridID, {_instant("h")} AS window_start, {_instant("h + 3600000")} AS window_end,
       count(*) AS records, sum(internet) AS internet
FROM (SELECT *, TimeInterval - ((TimeInterval % 3600000) + 3600000) % 3600000 AS h FROM bronze) b
WHERE epoch_ms(received_at) <= h + 3600000 + 48 * 3600000
GROUP BY 1, 2, 3"""
)

# Every feed row, as delivered.
ACTIVITY_ROWS = f"SELECT {_ACTIVITY_COLS} FROM activity"

# Row counts of the nine tables of the daily refresh.
LAYER_ROW_COUNTS = _q(
    _SUMMARY
    + """SELECT 'bronze_activity' AS table_name, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'tourist_names', (SELECT count(*) FROM names)
UNION ALL SELECT 'tourist_country', (SELECT count(*) FROM tourist)
UNION ALL SELECT 'internet_usage', (SELECT count(*) FROM bronze)
UNION ALL SELECT 'mobile_usage', (SELECT count(*) FROM bronze)
UNION ALL SELECT 'internet_per_tourist', (SELECT count(*) FROM summary)
UNION ALL SELECT 'mobile_per_tourist', (SELECT count(*) FROM summary)
UNION ALL SELECT 'country_count', (SELECT count(DISTINCT coalesce(country, '<null>')) FROM summary)
UNION ALL SELECT 'usage_percent', 2"""
)

# Data lines and files of the three exported gold tables.
GOLD_EXPORT_COUNTS = _q(
    _SUMMARY
    + """SELECT 'internet_per_tourist' AS table_name, (SELECT count(*) FROM summary) AS row_count, 1 AS file_count
UNION ALL SELECT 'mobile_per_tourist', (SELECT count(*) FROM summary), 1
UNION ALL SELECT 'country_count', (SELECT count(DISTINCT coalesce(country, '<null>')) FROM summary), 1"""
)

# Data lines and files of the exported bronze and silver tables; bronze is spread over ten files.
LAYER_EXPORT_COUNTS = _q(
    """SELECT 'bronze_activity' AS table_name, (SELECT count(*) FROM bronze) AS row_count,
       greatest(1, least(10, (SELECT count(*) FROM bronze))) AS file_count
UNION ALL SELECT 'tourist_names', (SELECT count(*) FROM names), 1
UNION ALL SELECT 'tourist_country', (SELECT count(*) FROM tourist), 1
UNION ALL SELECT 'internet_usage', (SELECT count(*) FROM bronze), 1
UNION ALL SELECT 'mobile_usage', (SELECT count(*) FROM bronze), 1"""
)

# Gaps and islands: consecutive present days share day - row_number().
TOURIST_VISITS = _q(
    f""", present AS (
  SELECT k, CAST({_local("TimeInterval")} AS DATE) AS day, count(*) AS records FROM keyed GROUP BY 1, 2),
islands AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY k ORDER BY day) AS INTEGER) AS island FROM present)
SELECT k AS GridID_countrycode,
       CAST(dense_rank() OVER (PARTITION BY k ORDER BY island) AS INTEGER) AS visit,
       min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(records) AS records
FROM islands GROUP BY k, island"""
)

CELL_VISITOR_MIX = _q(
    """, mix AS (
  SELECT b.GridID, cc.country, count(*) AS records, sum(b.internet) AS internet
  FROM bronze b LEFT JOIN code_country cc ON cc.code = b.countrycode
  GROUP BY 1, 2)
SELECT GridID, country, records, internet,
       records / sum(records) OVER (PARTITION BY GridID) AS records_share,
       CASE WHEN sum(internet) OVER (PARTITION BY GridID) <> 0
            THEN internet / sum(internet) OVER (PARTITION BY GridID) END AS internet_share
FROM mix"""
)

# Queries whose result is exact, by job name.
_LOADS = f"""WITH clean AS ({BRONZE_ACTIVITY_CLEAN}), loads AS (
  SELECT GridID, TimeInterval - TimeInterval % 3600000 AS h, sum(internet) AS load FROM clean GROUP BY 1, 2)
"""

CELL_BUSY_HOUR = f"""{_LOADS}, peaks AS (
  SELECT GridID, CAST({_local("h")} AS DATE) AS day, max(load) AS peak FROM loads GROUP BY 1, 2)
SELECT p.GridID, count(*) AS days, avg(peak) AS mean_daily_peak, max(peak) AS highest_peak,
       {_instant("(SELECT min(h) FROM loads l WHERE l.GridID = p.GridID AND l.load = max(p.peak))")} AS highest_peak_start
FROM peaks p GROUP BY p.GridID
"""

UNUSUAL_CELL_HOURS = f"""{_LOADS}, slots AS (
  SELECT *, median(load) OVER (PARTITION BY GridID, dayofweek({_local("h")}), hour({_local("h")})) AS usual_load FROM loads)
SELECT GridID, {_instant("h")} AS hour_start, load, usual_load FROM slots WHERE load > 5 * usual_load
"""

MEASURE_OUTLIERS = """
WITH long AS (
""" + " UNION ALL ".join(
    f"SELECT GridID, TimeInterval, countrycode, file_name, received_at, '{m}' AS measure, {m} AS value FROM activity"
    for m in _MEASURES.split(", ")
) + """), usual AS (
  SELECT *, median(value) OVER (PARTITION BY GridID, countrycode, measure) AS usual_value
  FROM long WHERE value > 0 AND NOT isnan(value))
SELECT * FROM usual WHERE value > 100 * usual_value
"""

# Daily usage per cell after every delivery was taken.
DAILY_CELL_USAGE = f"""WITH clean AS ({BRONZE_ACTIVITY_CLEAN})
SELECT GridID, CAST({_local("TimeInterval")} AS DATE) AS day, count(*) AS records, sum(smsin) AS sms_in,
       sum(smsout) AS sms_out, sum(callin) AS call_in, sum(callout) AS call_out, sum(internet) AS internet
FROM clean GROUP BY 1, 2
"""

# Every version of a record with its period; a version counts from the end of its arrival's files.
RECORD_HISTORY = f"""
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY GridID, TimeInterval, countrycode, received_at ORDER BY {_LATEST_ORDER}) AS rn
    FROM activity) t WHERE rn = 1),
changed AS (
  SELECT *, lag(ROW({_MEASURES})) OVER w AS before, row_number() OVER w AS nth FROM best
  WINDOW w AS (PARTITION BY GridID, TimeInterval, countrycode ORDER BY received_at))
SELECT GridID, TimeInterval, countrycode, {_MEASURES}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY GridID, TimeInterval, countrycode ORDER BY received_at) AS valid_to
FROM changed WHERE nth = 1 OR before IS DISTINCT FROM ROW({_MEASURES})
"""

# Current versions as if the corrections had never arrived.
LATEST_WITHOUT_FIXES = ACTIVITY_LATEST.replace(
    "FROM activity)", "FROM activity WHERE NOT ends_with(file_name, '_fix.csv'))"
)

_KNOWN_ON = f"CAST({_local('epoch_ms(received_at)')} AS DATE)"
_DAY = f"CAST({_local('TimeInterval')} AS DATE)"

# For each day and arrival day, its current versions are chosen anew from all that had arrived.
USAGE_REVISIONS = f"""
WITH valid AS (SELECT *, {_DAY} AS day, {_KNOWN_ON} AS known_on FROM activity WHERE ({_REASON}) IS NULL),
dates AS (SELECT DISTINCT day, known_on FROM valid),
ranked AS (
  SELECT d.known_on AS report, v.*, row_number() OVER (
    PARTITION BY d.known_on, GridID, TimeInterval, countrycode ORDER BY {_LATEST_ORDER}) AS rn
  FROM dates d JOIN valid v ON v.day = d.day AND v.known_on <= d.known_on)
SELECT day, report AS known_on, count(*) AS records, sum(CASE WHEN isnan(internet) THEN 0 ELSE coalesce(internet, 0) END) AS internet,
       sum({" + ".join(f"CASE WHEN isnan({m}) THEN 0 ELSE coalesce({m}, 0) END" for m in ("smsin", "smsout", "callin", "callout"))}) AS sms_call
FROM ranked WHERE rn = 1 GROUP BY day, report
"""

# Silent intervals one by one, joined into runs.
FEED_GAPS = f"""
WITH seen AS (SELECT DISTINCT GridID, TimeInterval AS t FROM activity WHERE ({_REASON}) IS NULL),
span AS (SELECT GridID, min(t) AS first, (SELECT max(t) FROM seen) AS last FROM seen GROUP BY GridID),
silent AS (
  SELECT s.GridID, i.t, s.last FROM span s, unnest(range(s.first, s.last + 1, 600000)) AS i(t)
  WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.GridID = s.GridID AND seen.t = i.t)),
runs AS (SELECT *, t - 600000 * row_number() OVER (PARTITION BY GridID ORDER BY t) AS run FROM silent)
SELECT GridID, {_instant("min(t)")} AS gap_start, {_instant("max(t) + 600000")} AS gap_end,
       count(*) AS intervals, max(t) = max(last) AS ongoing
FROM runs GROUP BY GridID, run
"""

_CLEAN_COUNTRY = f"""WITH clean AS ({BRONZE_ACTIVITY_CLEAN}), codes AS (
  SELECT c.countrycode, m.country FROM (SELECT DISTINCT countrycode FROM clean) c
  LEFT JOIN (SELECT DISTINCT calling_code, country FROM calling_codes WHERE main_region) m
    ON starts_with(CAST(c.countrycode AS VARCHAR), CAST(m.calling_code AS VARCHAR))),
located AS (SELECT clean.*, codes.country, GridID || '_' || countrycode AS k FROM clean JOIN codes USING (countrycode))"""

RETURNING_VISITORS = f"""{_CLEAN_COUNTRY},
present AS (SELECT DISTINCT k, country, CAST(date_trunc('week', {_local("TimeInterval")}) AS DATE) AS week FROM located),
weeks AS (SELECT DISTINCT week AS later_week FROM present)
SELECT p.country, p.week, w.later_week, count(*) AS visitors, count(q.k) AS returned, count(q.k) / count(*) AS returned_share
FROM present p JOIN weeks w ON w.later_week > p.week LEFT JOIN present q ON q.k = p.k AND q.week = w.later_week
GROUP BY p.country, p.week, w.later_week
"""

USAGE_CUBE = f"""{_CLEAN_COUNTRY},
slots AS (SELECT *, isodow({_local("TimeInterval")}) AS weekday, hour({_local("TimeInterval")}) AS hour_of_day FROM located)
SELECT grouping(country) = 0 AS by_country, grouping(weekday) = 0 AS by_weekday, grouping(hour_of_day) = 0 AS by_hour,
       country, weekday, hour_of_day, count(DISTINCT k) AS tourists, count(*) AS records, sum(internet) AS internet,
       sum(smsin + smsout + callin + callout) AS sms_call
FROM slots GROUP BY CUBE (country, weekday, hour_of_day)
"""

COUNTRIES_TOGETHER = f"""{_CLEAN_COUNTRY},
days AS (SELECT DISTINCT GridID, CAST({_local("TimeInterval")} AS DATE) AS day, country FROM located WHERE country IS NOT NULL),
own AS (SELECT country, count(*) AS n FROM days GROUP BY country)
SELECT a.country, b.country AS other_country, count(*) AS together, x.n AS cell_days, y.n AS other_cell_days,
       count(*) * (SELECT count(DISTINCT (GridID, day)) FROM days) / (x.n * y.n) AS lift
FROM days a JOIN days b ON a.GridID = b.GridID AND a.day = b.day AND a.country < b.country
JOIN own x ON x.country = a.country JOIN own y ON y.country = b.country
GROUP BY a.country, b.country, x.n, y.n
"""

BY_NAME = {
    "countries_together": COUNTRIES_TOGETHER,
    "feed_gaps": FEED_GAPS,
    "returning_visitors": RETURNING_VISITORS,
    "usage_cube": USAGE_CUBE,
    "usage_revisions": USAGE_REVISIONS,
    "cell_busy_hour": CELL_BUSY_HOUR,
    "unusual_cell_hours": UNUSUAL_CELL_HOURS,
    "measure_outliers": MEASURE_OUTLIERS,
    "word_count": WORD_COUNT,
    "word_count_jvm": WORD_COUNT_JVM,
    "word_tokens": WORD_TOKENS,
    "bronze_activity": BRONZE_ACTIVITY,
    "impute_country_code": IMPUTE_COUNTRY_CODE,
    "fill_measures": FILL_MEASURES,
    "imputed_code_shares": IMPUTED_CODE_SHARES,
    "sample_activity": SAMPLE_ACTIVITY,
    "activity_quarantine": ACTIVITY_QUARANTINE,
    "activity_latest": ACTIVITY_LATEST,
    "bronze_activity_clean": BRONZE_ACTIVITY_CLEAN,
    "duplicate_activity_keys": DUPLICATE_ACTIVITY_KEYS,
    "late_activity_rows": LATE_ACTIVITY_ROWS,
    "delivery_file_summary": DELIVERY_FILE_SUMMARY,
    "tourist_keys": TOURIST_KEYS,
    "tourist_names": TOURIST_NAMES,
    "tourist_country": TOURIST_COUNTRY,
    "names_per_record": NAMES_PER_RECORD,
    "tourist_per_record": TOURIST_PER_RECORD,
    "calling_code_country": CALLING_CODE_COUNTRY,
    "unknown_calling_codes": UNKNOWN_CALLING_CODES,
    "internet_usage": INTERNET_USAGE,
    "internet_usage_timed": INTERNET_USAGE_TIMED,
    "mobile_usage": MOBILE_USAGE,
    "internet_per_tourist": INTERNET_PER_TOURIST,
    "mobile_per_tourist": MOBILE_PER_TOURIST,
    "internet_per_tourist_fanout": INTERNET_PER_TOURIST_FANOUT,
    "mobile_per_tourist_fanout": MOBILE_PER_TOURIST_FANOUT,
    "internet_transfer_per_tourist": INTERNET_TRANSFER_PER_TOURIST,
    "tourist_usage_summary": TOURIST_USAGE_SUMMARY,
    "country_count": COUNTRY_COUNT,
    "usage_percent": USAGE_PERCENT,
    "usage_percent_report": USAGE_PERCENT_REPORT,
    "active_mobile_users": ACTIVE_MOBILE_USERS,
    "active_internet_users": ACTIVE_INTERNET_USERS,
    "internet_detail": INTERNET_DETAIL,
    "mobile_detail": MOBILE_DETAIL,
    "internet_distribution_by_country": INTERNET_DISTRIBUTION_BY_COUNTRY,
    "mobile_distribution_by_country": MOBILE_DISTRIBUTION_BY_COUNTRY,
    "country_usage_totals": COUNTRY_USAGE_TOTALS,
    "country_service_adoption": COUNTRY_SERVICE_ADOPTION,
    "cell_usage_totals": CELL_USAGE_TOTALS,
    "daily_usage_per_tourist": DAILY_USAGE_PER_TOURIST,
    "hourly_activity_by_country": HOURLY_ACTIVITY_BY_COUNTRY,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE,
    "tourist_activity_span": TOURIST_ACTIVITY_SPAN,
    "tourists_present_per_day": TOURISTS_PRESENT_PER_DAY,
    "arrivals_per_day": ARRIVALS_PER_DAY,
    "top_countries_by_tourists": TOP_COUNTRIES_BY_TOURISTS,
    "top_tourists_per_country": TOP_TOURISTS_PER_COUNTRY,
    "feed_completeness": FEED_COMPLETENESS,
    "cell_hourly_rhythm": CELL_HOURLY_RHYTHM,
    "tourist_visits": TOURIST_VISITS,
    "cell_visitor_mix": CELL_VISITOR_MIX,
}
