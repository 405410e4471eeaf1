"""SQL fragments shared by the reference queries of the plans."""

# Whole epoch seconds, rounded down, of a timestamp column (DuckDB).
def sec(col: str) -> str:
    return f"CAST(floor(epoch_us({col}) / 1000000) AS BIGINT)"


# The item number of an item_id text: trimmed, base-10 integer that fits an INT.
def item_no(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


# Start of the UTC hour / minute / second of a timestamp, independent of the session zone.
def trunc_utc(unit: str, col: str) -> str:
    return f"(date_trunc('{unit}', {col} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


# Timestamp results as naive UTC wall time, the form Spark rows take in a UTC session.
def naive_utc(sql: str, *cols: str) -> str:
    swaps = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" for c in cols)
    return f"SELECT * REPLACE ({swaps}) FROM ({sql})"
