"""SQL fragments shared by the reference SQL of the queries.

The reference SQL restates what a query returns in plain SQL over the
stored tables (registered as views named after them), written for DuckDB,
so tests can check the Spark plans against an independent engine.  These
fragments spell out the parsing rules once.
"""

BLANKS = "' ' || chr(9)"


def stripped(col: str) -> str:
    return f"trim({col}, {BLANKS})"


def lenient(col: str) -> str:
    """Lenient text-to-double: numbers, NaN and Infinity; else NULL."""
    s = stripped(col)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN lower({s}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN lower({s}) IN ('infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN lower({s}) = '-infinity' THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def strict(col: str) -> str:
    """Strict text-to-double: plain decimals only."""
    s = stripped(col)
    return (
        f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def date_of(col: str) -> str:
    """Calendar date of 'd/M/yyyy' text, NULL unless a real date."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(split_part({col}, '/', 3) || '-' || lpad(split_part({col}, '/', 2), 2, '0') "
        f"|| '-' || lpad(split_part({col}, '/', 1), 2, '0') AS DATE) END)"
    )


def time_ok(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"


def ts_of(date_col: str, time_col: str) -> str:
    d = date_of(date_col)
    return (
        f"(CASE WHEN {d} IS NOT NULL AND {time_ok(time_col)} "
        f"THEN CAST(strftime({d}, '%Y-%m-%d') || ' ' || {time_col} AS TIMESTAMP) END)"
    )


MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)

# Every raw row, measures cast leniently, ts parsed strictly.
REPORT_ROWS = (
    "SELECT file_id, line_no, meter_id, "
    + ts_of("date_text", "time_text")
    + " AS ts, "
    + ", ".join(f"{lenient(m)} AS {m}" for m in MEASURES)
    + " FROM meter_readings"
)

# Every raw row parsed strictly (ts NULL when invalid), repeats kept.
PARSED_LINES = (
    "SELECT file_id, line_no, meter_id, "
    + ts_of("date_text", "time_text")
    + " AS ts, "
    + ", ".join(f"{strict(m)} AS {m}" for m in MEASURES)
    + " FROM meter_readings"
)

# One row per distinct line with a valid ts.
INGESTED = (
    "SELECT DISTINCT ON (file_id, line_no) * FROM ("
    + PARSED_LINES
    + ") p WHERE ts IS NOT NULL"
)

# One row per (meter_id, ts), values of the latest delivery.
CURRENT = (
    "SELECT meter_id, ts, "
    + ", ".join(MEASURES)
    + ", file_id, line_no, received_at FROM ("
    "SELECT p.*, f.received_at, row_number() OVER (PARTITION BY p.meter_id, p.ts "
    "ORDER BY f.received_at DESC, p.file_id DESC, p.line_no DESC) AS rn "
    "FROM (" + INGESTED + ") p JOIN meter_files f USING (file_id)) q WHERE rn = 1"
)

TIME_OF_DAY = "strftime(ts, '%H:%M:%S')"
MINUTE_OF_DAY = "strftime(ts, '%H:%M:00')"
HOUR_OF_DAY = "strftime(ts, '%H:00:00')"


def key_hash(seed: int, *keys: str) -> str:
    """First eight hex digits of md5('<seed>:<k1>:<k2>') as an integer."""
    parts = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"CAST(('0x' || substr(md5('{seed}:' || {parts}), 1, 8)) AS BIGINT)"


_MODEL_MEASURES = ("global_active_power", "global_reactive_power", "global_intensity", "voltage")


def _model_columns(keys: str) -> str:
    return (
        f"SELECT {keys}, "
        + ", ".join(f"{lenient(m)} AS {m}" for m in _MODEL_MEASURES)
        + " FROM meter_readings"
    )


def _complete(rows: str) -> str:
    return f"SELECT * FROM ({rows}) m WHERE " + " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan({c})" for c in _MODEL_MEASURES
    )


# Model columns of every raw row (lenient cast), and the complete ones.
MODEL_COLUMNS = _model_columns("file_id, line_no")
COMPLETE_ROWS = _complete(MODEL_COLUMNS)

# One row per distinct complete line, with meter_id and the hash u.
MODEL_ROWS = (
    "SELECT c.*, " + key_hash(42, "c.file_id", "c.line_no") + " AS u FROM ("
    "SELECT DISTINCT ON (file_id, line_no) * FROM ("
    + _complete(_model_columns("file_id, line_no, meter_id"))
    + ") x) c"
)
