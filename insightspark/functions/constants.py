"""Fixed vocabularies and defaults shared by the operators.

The values here are part of the product's observable behaviour (column
orders, null tokens, date shapes, quota defaults), so they are stated once,
in plain text, in their natural order.
"""

from __future__ import annotations

# Metric columns of the row store, in the fixed display/analysis order.
METRIC_COLUMNS: tuple[str, ...] = (
    "attendances",
    "admissions",
    "long_waits",
    "handover_delays",
    "staff_on_duty",
    "wait_minutes",
    "within_4h_pct",
    "satisfaction",
)

# Metric columns stored as integers (the rest are doubles).
LONG_METRICS: tuple[str, ...] = (
    "attendances",
    "admissions",
    "long_waits",
    "handover_delays",
    "staff_on_duty",
)

# Every profiled column of the row store, in the fixed column order.
PROFILE_COLUMNS: tuple[str, ...] = (
    "obs_time",
    "site",
    "area",
    *METRIC_COLUMNS,
    "note",
)

# Text columns that are profiled as categorical or free text.
TEXT_COLUMNS: tuple[str, ...] = ("site", "area", "note")

# Cell texts that a CSV reader treats as missing values (exact match,
# case and white space significant).
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Shapes a value must start with to count as date-like when detecting
# datetime columns (anchored at the start only).
DATE_PREFIX_PATTERNS: tuple[str, ...] = (
    r"\d{4}-\d{2}-\d{2}",
    r"\d{2}/\d{2}/\d{4}",
    r"\d{2}-\d{2}-\d{4}",
    r"\d{4}/\d{2}/\d{2}",
    r"\w+ \d{1,2}, \d{4}",
    r"\d{1,2} \w+ \d{4}",
)

# A decimal number: optional sign, digits with optional fraction or a
# fraction alone, optional exponent; or a signed inf/infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"

# Valid column roles a user may set.
VALID_ROLES: tuple[str, ...] = ("metric", "identifier", "dimension", "text", "time")

# Default limits per role: requests per minute, requests per day,
# upload bytes per day, analysis jobs per day.
ROLE_DEFAULT_LIMITS: dict[str, tuple[int, int, int, int]] = {
    "viewer": (60, 10_000, 104_857_600, 100),
    "analyst": (180, 50_000, 524_288_000, 1_000),
    "admin": (600, 200_000, 2_147_483_648, 5_000),
}

# Request kinds that count as requests against per-minute and daily limits.
REQUEST_KINDS: tuple[str, ...] = ("request", "upload", "analysis_started")

# Content types accepted for CSV uploads (null and empty are accepted too).
CSV_CONTENT_TYPES: tuple[str, ...] = (
    "text/csv",
    "application/csv",
    "application/vnd.ms-excel",
    "text/plain",
    "application/octet-stream",
)

# Largest accepted upload, in bytes (10 MiB).
MAX_UPLOAD_BYTES = 10_485_760

# Bytes of a file inspected by the CSV screen.
SNIFF_BYTES = 8_192
