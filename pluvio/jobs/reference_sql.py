"""Reference SQL (DuckDB dialect) that states what the jobs return, used by the tests to check them.

Each constant is a complete query over the raw tables registered as views under their own names
(weather_stations, station_reports, daily_records, point_requests). Shared steps are common table expressions
composed below; the constants are named for what they compute. Text functions and the day/time forms mirror the
ingestion rules: trimming of white space, strict shapes, real calendar days, latest version per key.
"""

from __future__ import annotations

from pluvio import config

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DAILY_TIE = ["tavg", "tmin", "tmax", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "time"]
_REPORT_TIE = ["obs_time", "Po", "P", "U", "ff10", "Td", "Ff", "DD", "N", "VV", "RRR", "tR", "source", "date"]
_M = config.SERIES_MEASURES
_OTHER = [c for c in _M if c != "prcp"]


def _desc(cols: list[str]) -> str:
    return ", ".join(f'"{c}" DESC NULLS LAST' for c in cols)


def _q(cols: list[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{c}"' for c in cols)


DAILY_CTES = f"""
d_day AS (
  SELECT d.*, CASE
      WHEN regexp_full_match(trim(time, {_WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
        THEN try_strptime(trim(time, {_WS}), '%Y-%m-%d')::DATE
      WHEN regexp_full_match(trim(time, {_WS}), '\\d{{4}}/\\d{{2}}/\\d{{2}}')
        THEN try_strptime(trim(time, {_WS}), '%Y/%m/%d')::DATE
      WHEN regexp_full_match(trim(time, {_WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} 00:00:00')
        THEN try_strptime(substr(trim(time, {_WS}), 1, 10), '%Y-%m-%d')::DATE
    END AS day
  FROM daily_records d),
d_tagged AS (
  SELECT *, CASE WHEN time IS NULL THEN 'null_date' WHEN day IS NULL THEN 'bad_date'
                 WHEN station_id NOT IN (SELECT station_id FROM weather_stations) THEN 'unknown_station' END AS reason
  FROM d_day),
d_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, day
                               ORDER BY fetched_at DESC NULLS LAST, prcp DESC NULLS LAST, {_desc(_DAILY_TIE)}) AS _rn,
         count(*) OVER (PARTITION BY station_id, day) AS versions
  FROM d_tagged WHERE reason IS NULL),
clean_daily AS (
  SELECT station_id, day AS date, {_q(config.DAILY_COLUMNS)}, versions FROM d_ranked WHERE _rn = 1)"""

REPORT_CTES = f"""
r_time AS (
  SELECT r.*, CASE
      WHEN regexp_full_match(trim(date, {_WS}), '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}')
        THEN try_strptime(trim(date, {_WS}), '%d.%m.%Y %H:%M')
      WHEN regexp_full_match(trim(date, {_WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        THEN try_strptime(trim(date, {_WS}), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(date, {_WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
        THEN try_strptime(trim(date, {_WS}), '%Y-%m-%d')
    END AS obs_time
  FROM station_reports r),
r_tagged AS (
  SELECT *, CASE WHEN date IS NULL THEN 'null_date' WHEN obs_time IS NULL THEN 'bad_date'
                 WHEN station_id NOT IN (SELECT station_id FROM weather_stations) THEN 'unknown_station' END AS reason
  FROM r_time),
r_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_time
                               ORDER BY received_at DESC NULLS LAST, "T" DESC NULLS LAST, {_desc(_REPORT_TIE)}) AS _rn,
         count(*) OVER (PARTITION BY station_id, obs_time) AS versions
  FROM r_tagged WHERE reason IS NULL),
clean_reports AS (
  SELECT station_id, obs_time, {_q(config.REPORT_COLUMNS)}, versions FROM r_ranked WHERE _rn = 1)"""

SERIES_CTES = f"""{DAILY_CTES},{REPORT_CTES},
series AS (
  SELECT r.station_id, CAST(r.obs_time AS DATE) AS date, {_q(config.REPORT_MEASURES, 'r.')},
         {_q(config.DAILY_MEASURES, 'd.')}
  FROM clean_reports r JOIN clean_daily d ON r.station_id = d.station_id AND CAST(r.obs_time AS DATE) = d.date
  WHERE r.obs_time = date_trunc('day', r.obs_time)),
clamped AS (
  SELECT * REPLACE (CASE WHEN prcp < 0 THEN 0.0 ELSE prcp END AS prcp) FROM series)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


CLEAN_DAILY_RECORDS = _with(DAILY_CTES, "SELECT * FROM clean_daily")
CLEAN_STATION_REPORTS = _with(REPORT_CTES, "SELECT * FROM clean_reports")
UPSERT_DAILY_RECORDS = _with(DAILY_CTES, "SELECT * EXCLUDE (versions) FROM clean_daily")
STATION_DAY_SERIES = _with(SERIES_CTES, "SELECT * FROM series")

REJECTED_ROW_COUNTS = _with(f"{DAILY_CTES},{REPORT_CTES}", """
SELECT 'station_reports' AS table_name, reason, count(*) AS rows FROM r_tagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'daily_records', reason, count(*) FROM d_tagged WHERE reason IS NOT NULL GROUP BY reason""")

_REPORT_RAW = ["date", "T", "Po", "P", "U", "ff10", "Td", "Ff", "DD", "N", "VV", "RRR", "tR", "source", "received_at"]
_DAILY_RAW = ["time"] + config.DAILY_COLUMNS
DUPLICATE_KEYS = _with(f"{DAILY_CTES},{REPORT_CTES}", f"""
SELECT 'station_reports' AS table_name, station_id, obs_time AS at, count(*) AS copies,
       count(DISTINCT ({_q(_REPORT_RAW)})) AS distinct_versions
FROM r_tagged WHERE reason IS NULL GROUP BY station_id, obs_time HAVING count(*) >= 2
UNION ALL
SELECT 'daily_records', station_id, CAST(day AS TIMESTAMP), count(*), count(DISTINCT ({_q(_DAILY_RAW)}))
FROM d_tagged WHERE reason IS NULL GROUP BY station_id, day HAVING count(*) >= 2""")

_MERGED_CTE = f"""
merged AS (
  SELECT r.station_id, r.obs_time AS date, {_q(config.REPORT_COLUMNS, 'r.')}, {_q(config.DAILY_COLUMNS, 'd.')}
  FROM r_time r JOIN d_day d ON r.station_id = d.station_id AND r.obs_time = CAST(d.day AS TIMESTAMP)
  WHERE r.obs_time IS NOT NULL AND d.day IS NOT NULL)"""
MERGE_SOURCES = _with(f"{DAILY_CTES},{REPORT_CTES},{_MERGED_CTE}", "SELECT * FROM merged")
EXPORT_MERGED_CSV = MERGE_SOURCES

_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in config.CSV_NA_TOKENS)
CSV_SCAN = _with(f"{DAILY_CTES},{REPORT_CTES}", f"""
SELECT r.station_id, r.obs_time AS date, {_q(["T", "Po", "P", "U", "ff10", "Td", "Ff"], 'r.')},
       CASE WHEN r."DD" IN ({_NA}) THEN NULL ELSE r."DD" END AS "DD",
       CASE WHEN r."N" IN ({_NA}) THEN NULL ELSE r."N" END AS "N", r."VV",
       CASE WHEN r."RRR" IN ({_NA}) THEN NULL ELSE r."RRR" END AS "RRR", r."tR",
       CASE WHEN r.source IN ({_NA}) THEN NULL ELSE r.source END AS source, r.received_at,
       {_q(config.DAILY_COLUMNS, 'd.')}
FROM r_time r JOIN d_day d ON r.station_id = d.station_id AND r.obs_time = CAST(d.day AS TIMESTAMP)
WHERE r.obs_time IS NOT NULL AND d.day IS NOT NULL""")

PERIOD_SLICE = _with(DAILY_CTES, """
SELECT * EXCLUDE (versions) FROM clean_daily
WHERE station_id = 7000000001 AND date BETWEEN DATE '2000-01-01' AND DATE '2009-12-31'""")

CLAMP_NEGATIVE_RAIN = _with(SERIES_CTES, """
SELECT station_id, date, prcp AS prcp_raw, CASE WHEN prcp < 0 THEN 0.0 ELSE prcp END AS prcp FROM series""")

_FLAG = """
flagged AS (
  SELECT station_id, date, prcp,
         quantile_cont(prcp, 0.75) OVER m + 3 * (quantile_cont(prcp, 0.75) OVER m - quantile_cont(prcp, 0.25) OVER m)
           AS fence
  FROM clamped WINDOW m AS (PARTITION BY station_id, month(date))),
flags AS (SELECT *, coalesce(prcp > fence, false) AS is_extreme_rainfall FROM flagged)"""

MONTHLY_EXTREME_FLAG = _with(SERIES_CTES + "," + _FLAG, "SELECT * FROM flags")

TOP_EXTREME_EVENTS = _with(SERIES_CTES + "," + _FLAG, """
SELECT station_id, CAST(rk AS INTEGER) AS rank, date, prcp FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY prcp DESC, date ASC) AS rk
  FROM flags WHERE is_extreme_rainfall) WHERE rk <= 5""")

_PS = "[" + ", ".join(repr(p) for p in config.BUCKET_QUANTILES) + "]"
MONTHLY_QUANTILE_BUCKET = _with(SERIES_CTES, f"""
SELECT station_id, date, prcp,
       CASE WHEN prcp IS NULL OR len(edges) < 2 THEN NULL
            ELSE CAST(greatest(len(list_filter(edges, lambda e: e < round(prcp, 9))) - 1, 0) AS INTEGER) END
         AS rainfall_percentile
FROM (SELECT *, list_sort(list_distinct(list_transform(
               quantile_cont(prcp, {_PS}) OVER (PARTITION BY station_id, month(date)), lambda e: round(e, 9)))) AS edges
      FROM series)""")

_LONG = "long AS (UNPIVOT (SELECT station_id, date, " + _q(_OTHER) + " FROM series) ON " + _q(_OTHER) + \
        " INTO NAME column_name VALUE value)"
IQR_OUTLIER_FLAG = _with(SERIES_CTES + ",\n" + _LONG, """
SELECT station_id, date, column_name, value, lower, upper FROM (
  SELECT *, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper FROM (
    SELECT *, quantile_cont(value, 0.25) OVER g AS q25, quantile_cont(value, 0.75) OVER g AS q75
    FROM long WINDOW g AS (PARTITION BY station_id, column_name)))
WHERE value < lower OR value > upper""")


def _repair(c: str, src: str = "series") -> str:
    return (f'CASE WHEN "{c}" < quantile_cont("{c}", 0.25) OVER s - 1.5 * (quantile_cont("{c}", 0.75) OVER s '
            f'- quantile_cont("{c}", 0.25) OVER s) OR "{c}" > quantile_cont("{c}", 0.75) OVER s + 1.5 * '
            f'(quantile_cont("{c}", 0.75) OVER s - quantile_cont("{c}", 0.25) OVER s) '
            f'THEN median("{c}") OVER c5 ELSE "{c}" END AS "{c}"')


MEDIAN_REPAIR = _with(SERIES_CTES, f"""
SELECT station_id, date, {", ".join(_repair(c) if c != "prcp" else '"prcp"' for c in _M)}
FROM series WINDOW s AS (PARTITION BY station_id),
                   c5 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)""")

MONTHLY_RAIN_STATS = _with(SERIES_CTES, """
SELECT station_id, CAST(month(date) AS INTEGER) AS month, avg(prcp) AS monthly_rain_mean,
       stddev_samp(prcp) AS monthly_rain_std, count_if(coalesce(prcp > 0, false)) AS monthly_rain_days
FROM clamped GROUP BY station_id, month(date)""")

ATTACH_MONTHLY_STATS = _with(SERIES_CTES, """
SELECT station_id, date, CAST(month(date) AS INTEGER) AS month, avg(prcp) OVER m AS monthly_rain_mean,
       stddev_samp(prcp) OVER m AS monthly_rain_std, count_if(coalesce(prcp > 0, false)) OVER m AS monthly_rain_days
FROM clamped WINDOW m AS (PARTITION BY station_id, month(date))""")


def _streaks(src: str) -> str:
    return f"""
SELECT station_id, date, prcp,
       CAST(wet_n - coalesce(wet_at_dry, 0) AS INTEGER) AS continuous_rain_days,
       CAST(dry_n - coalesce(dry_at_wet, 0) AS INTEGER) AS continuous_dry_days
FROM (
  SELECT *, last_value(CASE WHEN coalesce(prcp = 0, false) THEN wet_n END IGNORE NULLS) OVER r AS wet_at_dry,
            last_value(CASE WHEN coalesce(prcp > 0, false) THEN dry_n END IGNORE NULLS) OVER r AS dry_at_wet
  FROM (SELECT *, count_if(coalesce(prcp > 0, false)) OVER r AS wet_n,
                  count_if(coalesce(prcp = 0, false)) OVER r AS dry_n
        FROM {src} WINDOW r AS (PARTITION BY station_id ORDER BY date ROWS UNBOUNDED PRECEDING))
  WINDOW r AS (PARTITION BY station_id ORDER BY date ROWS UNBOUNDED PRECEDING))"""


RAIN_STREAKS = _with(SERIES_CTES, _streaks("series"))

_PROFILE_COUNTS = ", ".join(f'count_if("{c}" IS NULL) AS "{c}"' for c in _M)
LOAD_AND_PROFILE = _with(SERIES_CTES, f"""
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, missing_count / _rows AS missing_share,
       coalesce(missing_count / _rows > 0.4, false) AS dropped
FROM (UNPIVOT (SELECT count(*)::DOUBLE AS _rows, {_PROFILE_COUNTS} FROM series) ON {_q(_M)}
      INTO NAME column_name VALUE missing_count)""")

_MERGED_COLS = [c for c in config.REPORT_COLUMNS + config.DAILY_COLUMNS]
SPARSE_COLUMN_CHECK = _with(f"{DAILY_CTES},{REPORT_CTES},{_MERGED_CTE}", f"""
SELECT column_name, 100.0 * missing_count / _rows AS missing_percent,
       coalesce(100.0 * missing_count / _rows > 30, false) AS over_threshold
FROM (UNPIVOT (SELECT count(*)::DOUBLE AS _rows, {", ".join(f'count_if("{c}" IS NULL) AS "{c}"' for c in _MERGED_COLS)}
               FROM merged) ON {_q(_MERGED_COLS)} INTO NAME column_name VALUE missing_count)""")

DESCRIBE_NUMERIC = _with(SERIES_CTES, "\nUNION ALL\n".join(
    f"""SELECT station_id, '{c}' AS column_name, count("{c}") AS n, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       min("{c}") AS min, quantile_cont("{c}", 0.25) AS q25, quantile_cont("{c}", 0.5) AS q50,
       quantile_cont("{c}", 0.75) AS q75, max("{c}") AS max
FROM series GROUP BY station_id""" for c in _M))

_ANY_NULL = " OR ".join(f'"{c}" IS NULL' for c in _M)
_NULL_CELLS = " + ".join(f'CAST("{c}" IS NULL AS INTEGER)' for c in _M)
TABLE_OVERVIEW = _with(SERIES_CTES, f"""
SELECT station_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count_if(NOT ({_ANY_NULL})) AS complete_rows
FROM series GROUP BY station_id""")

SPLIT_BY_COMPLETENESS = _with(SERIES_CTES, f"""
SELECT station_id, date, NOT ({_ANY_NULL}) AS complete, CAST({_NULL_CELLS} AS INTEGER) AS missing_columns
FROM series""")

DROP_INCOMPLETE_ROWS = _with(SERIES_CTES, f"SELECT * FROM series WHERE NOT ({_ANY_NULL})")

QUALITY_COUNTS = _with(SERIES_CTES + "," + _FLAG + ",\n" + _LONG, f"""
SELECT s.station_id, count_if(coalesce(s.prcp < 0, false)) AS negative_prcp,
       (SELECT count_if(is_extreme_rainfall) FROM flags f WHERE f.station_id = s.station_id) AS extreme_rain,
       coalesce((SELECT count(*) FROM (
          SELECT *, quantile_cont(value, 0.25) OVER g AS q25, quantile_cont(value, 0.75) OVER g AS q75
          FROM long WINDOW g AS (PARTITION BY station_id, column_name)) o
        WHERE o.station_id = s.station_id AND (o.value < o.q25 - 1.5 * (o.q75 - o.q25)
                                               OR o.value > o.q75 + 1.5 * (o.q75 - o.q25))), 0) AS outlier_cells,
       CAST(sum({_NULL_CELLS}) AS BIGINT) AS missing_cells, count_if({_ANY_NULL}) AS incomplete_rows
FROM series s GROUP BY s.station_id""")

REPORT_MISSING_PROFILE = _with(REPORT_CTES, """
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, missing_count / _rows AS missing_share,
       coalesce(missing_count / _rows > 0.4, false) AS dropped
FROM (UNPIVOT (SELECT count(*)::DOUBLE AS _rows, """ + ", ".join(
    f'count_if("{c}" IS NULL) AS "{c}"' for c in ["T", "Po", "P", "U", "ff10", "Td", "Ff", "DD", "N", "VV", "RRR", "tR"])
    + """ FROM clean_reports) ON "T", "Po", "P", "U", "ff10", "Td", "Ff", "DD", "N", "VV", "RRR", "tR"
      INTO NAME column_name VALUE missing_count)""")

MONTHLY_STATION_SUMMARY = _with(SERIES_CTES + "," + _FLAG, """
SELECT f.station_id, CAST(year(f.date) AS INTEGER) AS year, CAST(month(f.date) AS INTEGER) AS month,
       count(*) AS days, sum(f.prcp) AS rain_total, count_if(coalesce(f.prcp > 0, false)) AS wet_days,
       count_if(f.is_extreme_rainfall) AS extreme_days, count_if(f.prcp IS NULL) AS missing_prcp,
       avg(s.tavg) AS tavg_mean
FROM flags f JOIN series s USING (station_id, date)
GROUP BY f.station_id, year(f.date), month(f.date)""")

SERIES_COVERAGE = _with(SERIES_CTES + """,
span AS (SELECT station_id, min(date) AS first, max(date) AS last FROM series GROUP BY station_id),
days AS (SELECT station_id, CAST(unnest(range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
marked AS (SELECT d.station_id, d.day, s.date IS NOT NULL AS present FROM days d
           LEFT JOIN series s ON s.station_id = d.station_id AND s.date = d.day),
runs AS (SELECT *, sum(CAST(present AS INTEGER)) OVER (PARTITION BY station_id ORDER BY day) AS grp FROM marked),
gaps AS (SELECT station_id, year(day) AS year, grp, count(*) AS len FROM runs WHERE NOT present
         GROUP BY station_id, year(day), grp),
longest AS (SELECT station_id, year, max(len) AS longest FROM gaps GROUP BY station_id, year)""", """
SELECT m.station_id, CAST(year(m.day) AS INTEGER) AS year, count_if(m.present) AS present_days,
       count(*) AS expected_days, count_if(NOT m.present) AS missing_days,
       CAST(coalesce(any_value(l.longest), 0) AS INTEGER) AS longest_gap
FROM marked m LEFT JOIN longest l ON l.station_id = m.station_id AND l.year = year(m.day)
GROUP BY m.station_id, year(m.day)""")

CALENDAR_FEATURES = _with(SERIES_CTES, """
SELECT station_id, date, CAST(month(date) AS INTEGER) AS month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(date) / 365) AS day_sin, cos(2 * pi() * dayofyear(date) / 365) AS day_cos,
       CASE WHEN month(date) <= 3 THEN 'winter' WHEN month(date) <= 6 THEN 'spring'
            WHEN month(date) <= 9 THEN 'summer' ELSE 'autumn' END AS season
FROM series""")


def _rolling_cols(features: list[str] = config.KEY_FEATURES) -> str:
    parts = []
    for f in features:
        for n in config.ROLLING_WINDOWS:
            w, w2 = f"w{n}", f"w{2 * n}"
            mean = f'CASE WHEN count("{f}") OVER {w} = {n} THEN avg("{f}") OVER {w} END'
            mean2 = f'CASE WHEN count("{f}") OVER {w2} = {2 * n} THEN avg("{f}") OVER {w2} END'
            parts.append(f'{mean} AS "{f}_rolling_mean_{n}"')
            parts.append(f'CASE WHEN count("{f}") OVER {w} = {n} THEN stddev_samp("{f}") OVER {w} END '
                         f'AS "{f}_rolling_std_{n}"')
            parts.append(f'({mean}) - ({mean2}) AS "{f}_trend_{n}"')
    return ",\n       ".join(parts)


_ROLL_WINDOWS = ", ".join(f"w{n} AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
                          for n in sorted({m for k in config.ROLLING_WINDOWS for m in (k, 2 * k)}))
ROLLING_WINDOW_STATS = _with(SERIES_CTES, f"""
SELECT station_id, date,
       {_rolling_cols()}
FROM series WINDOW {_ROLL_WINDOWS}""")

LONG_SERIES_WINDOWS = _with(REPORT_CTES + """,
reports AS (
  SELECT station_id, obs_time AS date, "T", "U", "P", ff10,
         CASE WHEN regexp_full_match(trim("RRR"), '[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim("RRR") AS DOUBLE)
              WHEN lower(trim("RRR")) IN ('no precipitation', 'trace of precipitation') THEN 0 END AS rain
  FROM clean_reports)""", f"""
SELECT r.station_id, r.date AS obs_time, rain,
       {_rolling_cols(["T", "U", "P", "ff10", "rain"])},
       s.continuous_rain_days AS wet_streak, s.continuous_dry_days AS dry_streak
FROM reports r JOIN ({_streaks("(SELECT station_id, date, rain AS prcp FROM reports)")}) s USING (station_id, date)
WINDOW {_ROLL_WINDOWS}""")

SAME_DAY_HISTORY = _with(SERIES_CTES, """
SELECT station_id, date, prcp, m3 AS prcp_historical_mean_3, m7 AS prcp_historical_mean_7,
       m14 AS prcp_historical_mean_14, prcp - m3 AS prcp_historical_diff_3, prcp - m7 AS prcp_historical_diff_7,
       prcp - m14 AS prcp_historical_diff_14
FROM (SELECT *, avg(prcp) OVER (g ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m3,
                avg(prcp) OVER (g ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
                avg(prcp) OVER (g ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS m14
      FROM series WINDOW g AS (PARTITION BY station_id, month(date), dayofyear(date) ORDER BY date))""")

RAIN_INTENSITY = _with(SERIES_CTES, """
SELECT station_id, date, prcp,
       CASE WHEN prcp IS NULL THEN NULL WHEN prcp <= 0 THEN 'none' WHEN prcp <= 10 THEN 'light'
            WHEN prcp <= 25 THEN 'moderate' WHEN prcp <= 50 THEN 'heavy' ELSE 'storm' END AS rain_intensity
FROM series""")

RAIN_DAY_COUNTS = _with(SERIES_CTES, """
SELECT station_id, date,
       CAST(CASE WHEN count(*) OVER w7 = 7 THEN sum(CASE WHEN prcp > 0 THEN 1 ELSE 0 END) OVER w7 END AS INTEGER)
         AS rain_days,
       CAST(CASE WHEN count(*) OVER w7 = 7 THEN sum(flag) OVER w7 END AS INTEGER) AS extreme_rain_days
FROM (SELECT *, CASE WHEN prcp > quantile_cont(prcp, 0.95) OVER (PARTITION BY station_id) THEN 1 ELSE 0 END AS flag
      FROM series)
WINDOW w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")

WEATHER_PATTERN_FEATURES = _with(SERIES_CTES, """
SELECT station_id, date, temp_humidity_index, pressure_trend, temp_pressure_index, humidity_change,
       CAST(CASE WHEN pressure_trend > 0 THEN 1 ELSE -1 END + CASE WHEN humidity_change > 0 THEN 1 ELSE -1 END
            AS INTEGER) AS weather_change_pattern
FROM (SELECT *, 0.8 * "T" + ("U" / 100) * ("T" - 14.4) + 46.4 AS temp_humidity_index,
             "P" - lag("P") OVER w AS pressure_trend, "T" * "P" AS temp_pressure_index,
             "U" - lag("U") OVER w AS humidity_change
      FROM series WINDOW w AS (PARTITION BY station_id ORDER BY date))""")


def _corr(f: str, over: str = "") -> str:
    sxy, sxx, syy = (f'regr_sxy(prcp, "{f}"){over}', f'regr_sxx(prcp, "{f}"){over}', f'regr_syy(prcp, "{f}"){over}')
    return f"CASE WHEN {sxx} * {syy} > 0 THEN abs({sxy} / sqrt({sxx} * {syy})) END"


TARGET_CORRELATION = _with(SERIES_CTES, "\nUNION ALL\n".join(
    f"SELECT station_id, '{f}' AS feature, {_corr(f)} AS correlation FROM series GROUP BY station_id"
    for f in ["T", "U", "P", "ff10"]))

CORRELATION_WEIGHTED = _with(SERIES_CTES, f"""
SELECT station_id, date, {", ".join(f'"{f}" * coalesce({_corr(f, " OVER s")}, 0) AS "{f}_weighted"'
                                    for f in ["T", "U", "P", "ff10"])},
       "T" * "U" AS temp_humidity_comb, "P" * "ff10" AS pressure_wind_comb
FROM series WINDOW s AS (PARTITION BY station_id)""")


def _scaled(f: str, lo: str, hi: str) -> str:
    return (f'CASE WHEN "{f}" IS NULL OR {lo} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 '
            f'ELSE ("{f}" - {lo}) / ({hi} - {lo}) END AS "{f}"')


MINMAX_SCALE = _with(SERIES_CTES, f"""
SELECT station_id, date, {", ".join(_scaled(f, f'min("{f}") OVER s', f'max("{f}") OVER s') for f in config.KEY_FEATURES)}
FROM series WINDOW s AS (PARTITION BY station_id)""")

MINMAX_INVERSE = _with(SERIES_CTES, f"SELECT station_id, date, {_q(config.KEY_FEATURES)} FROM series")

FIT_SCALING_ON_PERIOD = _with(SERIES_CTES + f""",
ranges AS (SELECT station_id, {", ".join(f'min("{f}") AS "lo_{f}", max("{f}") AS "hi_{f}"' for f in config.KEY_FEATURES)}
           FROM series WHERE date BETWEEN DATE '1961-01-01' AND DATE '2000-12-31' GROUP BY station_id)""", f"""
SELECT s.station_id, s.date, {", ".join(_scaled(f, f'r."lo_{f}"', f'r."hi_{f}"') for f in config.KEY_FEATURES)}
FROM series s LEFT JOIN ranges r USING (station_id)""")

MEAN_FILL = _with(SERIES_CTES, f"""
SELECT station_id, date, {", ".join(f'coalesce("{c}", avg("{c}") OVER s) AS "{c}"' for c in _M)}
FROM series WINDOW s AS (PARTITION BY station_id)""")

def _nearest(k: int) -> str:
    return f"""
nearest AS (
  SELECT request_id, station_id, distance_km, row_number() OVER by_distance AS place FROM (
    SELECT p.request_id, s.station_id,
           2 * 6371.0 * asin(sqrt(least(greatest(
             pow(sin((radians(s.latitude) - radians(p.latitude)) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(s.latitude))
               * pow(sin((radians(s.longitude) - radians(p.longitude)) / 2), 2), 0), 1))) AS distance_km
    FROM point_requests p, weather_stations s)
  WINDOW by_distance AS (PARTITION BY request_id ORDER BY distance_km, station_id)
  QUALIFY row_number() OVER by_distance <= {k})"""


_NEAREST = _nearest(1)
NEAREST_STATION = _with(_NEAREST, "SELECT * EXCLUDE (place) FROM nearest")

POINT_GAP_FILLED_SERIES = _with(DAILY_CTES + "," + _nearest(4), f"""
SELECT p.request_id, d.date,
       {", ".join(f'arg_min(d."{c}", n.place) FILTER (d."{c}" IS NOT NULL) AS "{c}"' for c in config.DAILY_MEASURES)}
FROM point_requests p JOIN nearest n USING (request_id)
JOIN clean_daily d ON d.station_id = n.station_id AND d.date >= p.start_date
  AND (p.end_date IS NULL OR d.date <= p.end_date)
GROUP BY ALL""")

POINT_DAILY_FETCH = _with(DAILY_CTES + "," + _NEAREST, f"""
SELECT p.request_id, n.station_id, d.date, {_q(config.DAILY_MEASURES, 'd.')}
FROM point_requests p JOIN nearest n USING (request_id)
JOIN clean_daily d ON d.station_id = n.station_id AND d.date >= p.start_date
  AND (p.end_date IS NULL OR d.date <= p.end_date)""")

NEAREST_STATION_DAILY_SERIES = _with(SERIES_CTES + "," + _NEAREST, f"""
SELECT p.request_id, n.station_id, n.distance_km, s.date, {_q(_M, 's.')}
FROM point_requests p JOIN nearest n USING (request_id)
JOIN series s ON s.station_id = n.station_id AND s.date >= p.start_date
  AND (p.end_date IS NULL OR s.date <= p.end_date)""")

STATION_REPORTS_DAILY_AGGREGATE = _with(REPORT_CTES, "SELECT station_id, obs_time::DATE AS date, count(*) AS reports, "
    + ", ".join(f'min("{m}") AS "{m}_min", max("{m}") AS "{m}_max", avg("{m}") AS "{m}_mean", count("{m}") AS "{m}_count"'
                for m in config.REPORT_MEASURES) + " FROM clean_reports GROUP BY ALL")

SOURCE_AGREEMENT = _with(f"{DAILY_CTES},{REPORT_CTES}", """,
days AS (SELECT station_id, obs_time::DATE AS date, avg("T") AS t, avg("P") AS p FROM clean_reports GROUP BY ALL),
pairs AS (
  SELECT station_id, year(date) AS year, 'temperature' AS measure, t AS a, tavg AS b
  FROM days JOIN clean_daily USING (station_id, date)
  UNION ALL
  SELECT station_id, year(date), 'pressure', p, pres FROM days JOIN clean_daily USING (station_id, date))
SELECT station_id, year::INTEGER AS year, measure, count(*) AS pairs, avg(a - b) AS bias, avg(abs(a - b)) AS mean_abs_diff,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL""")

# Quartiles by rank are the same quartiles.
APPROX_MONTHLY_EXTREME_FLAG = MONTHLY_EXTREME_FLAG
APPROX_DESCRIBE_NUMERIC = DESCRIBE_NUMERIC


def oracle_queries() -> dict[str, str]:
    """{job name: reference SQL} for every job whose rows the SQL states exactly."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and sql.startswith("WITH ")}
