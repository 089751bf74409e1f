"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from __future__ import annotations


def tokens(expr: str, separator: str) -> str:
    return f"""CASE WHEN {expr} <> '' AND rtrim({expr}, '{separator}') = '' THEN []
                    ELSE string_split(rtrim({expr}, '{separator}'), '{separator}') END"""


def parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def csv_readings(source: str, column: str) -> str:
    """Build SQL that parses the CSV in ``column`` into id, ts and vc, dropping malformed rows."""
    field_regex = '("(?:[^"]|"")*"|[^",\\r\\n]*)'
    return f"""
        SELECT * EXCLUDE (f), f[1] AS id, {parse_integer("f[2]", "BIGINT")} AS ts,
               {parse_integer("f[3]", "INTEGER")} AS vc
        FROM (
            SELECT * EXCLUDE (m),
                   [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
                    FOR x IN [m.a, m.b, m.c]] AS f
            FROM (
                SELECT *,
                       regexp_extract({column}, '^{field_regex},{field_regex},{field_regex}$', ['a', 'b', 'c']) AS m
                FROM {source} WHERE regexp_full_match({column}, '{field_regex},{field_regex},{field_regex}')))
        WHERE (f[2] IS NULL OR ts IS NOT NULL) AND (f[3] IS NULL OR vc IS NOT NULL)"""


def stamped(
    predicate: str, table: str = "sensor_readings", time_column: str = "ts"
) -> str:
    """Build SQL that filters rows and adds ``newest``, the max event time of earlier arrivals."""
    return f"""
        SELECT *, max({time_column}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS newest
        FROM {table} WHERE {predicate}"""


def floor_to(value: str, step: int) -> str:
    return f"({value} - ({value} % {step} + {step}) % {step})"


def seconds_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"
