"""Column names, parameters and fixed labels shared by the preparation jobs."""

from __future__ import annotations

# Measurements carried by the sub-daily station file.
REPORT_MEASURES = ["T", "Po", "P", "U", "ff10", "Td", "Ff", "VV"]
# Every payload column of a cleaned station report, in file order.
REPORT_COLUMNS = ["T", "Po", "P", "U", "ff10", "Td", "Ff", "DD", "N", "VV", "RRR", "tR", "source", "received_at"]

# Measurements carried by the daily summary file.
DAILY_MEASURES = ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun"]
DAILY_COLUMNS = DAILY_MEASURES + ["fetched_at"]

# The station-day series: report measurements, then daily measurements.
SERIES_MEASURES = REPORT_MEASURES + DAILY_MEASURES

KEYS = ["station_id"]
ORDER = "date"
TARGET = "prcp"

# Features used for scaling, rolling statistics and training sequences, in this order.
KEY_FEATURES = ["T", "U", "P", "ff10", "prcp"]
ROLLING_WINDOWS = (3, 7, 14)
SEQUENCE_LENGTH = 14

# Missing-share thresholds: the loader drops columns above 0.4, the cleaning check reports above 30 %.
LOADER_MISSING_THRESHOLD = 0.4
CLEANING_MISSING_PERCENT = 30.0

# Cell texts that a CSV scan treats as missing (the default missing-value markers of pandas' CSV reader).
CSV_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Season per quarter of the year (months 1-3, 4-6, 7-9, 10-12).
SEASONS_EN = ["winter", "spring", "summer", "autumn"]
SEASONS_ORIGINAL = ["冬季", "春季", "夏季", "秋季"]

# Rain intensity classes: upper bounds in mm (closed on the right) and their labels.
RAIN_INTENSITY_BOUNDS = [0.0, 10.0, 25.0, 50.0]
RAIN_INTENSITY_EN = ["none", "light", "moderate", "heavy", "storm"]
RAIN_INTENSITY_ORIGINAL = ["无降水", "小雨", "中雨", "大雨", "暴雨"]

# Outlier fences: extreme rain above Q75 + 3 IQR of the calendar month; other values outside 1.5 IQR.
EXTREME_RAIN_IQR = 3.0
OUTLIER_IQR = 1.5
# Quantile edges for the monthly rain bucket: 0, 0.01, ..., 1.
BUCKET_QUANTILES = [round(i / 100, 2) for i in range(101)]
BUCKET_ROUND_DIGITS = 9
# Extreme-rain flag of the feature table: above the series' 95th percentile.
P95 = 0.95

EARTH_RADIUS_KM = 6371.0
