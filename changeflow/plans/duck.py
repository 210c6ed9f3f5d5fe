"""Building blocks of the DuckDB reference queries that sit beside the jobs.

The reference queries read the same Parquet tables (registered as views
under their table names) and compute each result straight from the JSON
text with DuckDB's JSON functions, sharing no code with the Spark jobs.
"""

from __future__ import annotations

INT_TYPES = "('UBIGINT', 'BIGINT')"


def num(expr: str, path: str) -> str:
    """A JSON integer at ``path`` as BIGINT; NULL when absent or of another type."""
    return (f"(CASE WHEN json_type({expr}, '{path}') IN {INT_TYPES} "
            f"THEN CAST({expr} ->> '{path}' AS BIGINT) END)")


def dbl(expr: str, path: str) -> str:
    """A JSON number at ``path`` as DOUBLE."""
    return (f"(CASE WHEN json_type({expr}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST({expr} ->> '{path}' AS DOUBLE) END)")


def txt(expr: str, path: str) -> str:
    """A JSON value at ``path`` as text (strings unquoted)."""
    return f"({expr} ->> '{path}')"


def obj(expr: str, path: str) -> str:
    """The JSON object at ``path``, NULL unless it is an object."""
    return f"(CASE WHEN json_type({expr}, '{path}') = 'OBJECT' THEN {expr} -> '{path}' END)"


def micros(expr: str, path: str, cut_to_millis: bool = False) -> str:
    v = num(expr, path)
    if cut_to_millis:
        v = f"(({v} // 1000) * 1000)"
    return f"make_timestamp({v})"


def millis(expr: str, path: str) -> str:
    return f"make_timestamp({num(expr, path)} * 1000)"


def day() -> str:
    """The UTC date of a message."""
    return "CAST(timezone('UTC', \"timestamp\") AS DATE)"


def messages(table: str) -> str:
    """Distinct messages of a topic table with the value parsed as ``j``."""
    return (f'SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", '
            f'"timestamp", key, value, TRY_CAST(value AS JSON) AS j FROM {table}')


def changes(table: str) -> str:
    """Valid changes of a topic table: object payload, known op, numeric id."""
    return f"""
SELECT *, {num('img', '$.id')} AS id FROM (
  SELECT topic, "partition", "offset", "timestamp", value, j,
         j ->> '$.payload.op' AS op,
         CASE WHEN j ->> '$.payload.op' = 'd' THEN {obj('j', '$.payload.before')}
              ELSE {obj('j', '$.payload.after')} END AS img,
         {obj('j', '$.payload.before')} AS bef,
         {obj('j', '$.payload.after')} AS aft,
         {num('j', '$.payload.source.ts_ms')} AS src_ms,
         {num('j', '$.payload.ts_ms')} AS ts_ms
  FROM ({messages(table)}) m
  WHERE json_type(j, '$.payload') = 'OBJECT')
WHERE op IN ('r', 'c', 'u', 'd') AND {num('img', '$.id')} IS NOT NULL"""


def last_per_id(table: str, until: str | None = None) -> str:
    """The last change of every id (optionally committed at or before ``until`` ms)."""
    cond = f"WHERE src_ms <= {until}" if until else ""
    return f"""
SELECT * FROM ({changes(table)}) c {cond}
QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY src_ms DESC, ts_ms DESC, "partition" DESC, "offset" DESC) = 1"""
