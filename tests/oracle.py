"""Runs a DuckDB statement over a folder of input tables and compares results.

Both results are compared inside DuckDB as multisets (EXCEPT ALL both ways),
with doubles rounded to 6 decimals and timestamps compared as UTC instants.
Rows left over on both sides are then paired on their other columns, and
doubles that differ by no more than 1e-6 count as equal, so a value that sits
on a rounding boundary (0.2453125) does not fail by landing on either side.
"""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa

TABLES = ("wells", "forecast_requests", "well_requests", "request_log", "probes",
          "container_samples")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(sql: str, data_dir: str):
    return connect(data_dir).execute(sql).df()


def _float_columns(con, name: str, columns) -> set:
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {name})").fetchall())
    return {c for c in columns
            if types[c].upper() in ("DOUBLE", "FLOAT", "REAL") or types[c].upper().startswith("DECIMAL")}


def _close(a, b) -> bool:
    # Both sides are already rounded to 6 decimals: values 1e-6 apart can
    # round to neighbours 2e-6 apart.
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 2.5e-6 * max(1.0, abs(b))


def _pair_within_tolerance(extra, missing, float_positions) -> bool:
    """True when every leftover row finds a partner that differs only in doubles, by 1e-6."""
    if len(extra) != len(missing):
        return False
    unmatched = list(missing)
    for row in extra:
        for i, cand in enumerate(unmatched):
            if all(_close(row[k], cand[k]) if k in float_positions else row[k] == cand[k]
                   for k in range(len(row))):
                del unmatched[i]
                break
        else:
            return False
    return True


def _normalised(con, name: str, columns) -> str:
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {name})").fetchall())
    parts = []
    for c in columns:
        t = types[c].upper()
        q = f'"{c}"'
        if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
            parts.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        elif t.startswith("TIMESTAMP"):
            parts.append(f"CAST(CAST({q} AS TIMESTAMPTZ) AS TIMESTAMP) AS {q}")
        elif t == "DATE":
            parts.append(f"CAST({q} AS DATE) AS {q}")
        else:
            parts.append(q)
    return f"SELECT {', '.join(parts)} FROM {name}"


def assert_same(df, sql: str, data_dir: str, results: dict | None = None) -> None:
    """Compares ``df`` with a statement over the tables of ``data_dir`` and over ``results``, DataFrames by view name."""
    columns = df.columns
    con = connect(data_dir)
    for name, result in (results or {}).items():
        con.register(name, result.toArrow())
    got: pa.Table = df.toArrow()
    con.register("got_rows", got)
    con.execute(f"CREATE TEMP TABLE want_rows AS SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    g = _normalised(con, "got_rows", columns)
    w = _normalised(con, "want_rows", columns)
    n_got = con.execute("SELECT count(*) FROM got_rows").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want_rows").fetchone()[0]
    assert n_got == n_want, f"{n_got} rows, expected {n_want}"
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {w}) LIMIT 1001").fetchall()
    missing = con.execute(f"SELECT * FROM ({w} EXCEPT ALL {g}) LIMIT 1001").fetchall()
    floats = _float_columns(con, "got_rows", columns)
    float_positions = {i for i, c in enumerate(columns) if c in floats}
    if extra or missing:
        assert len(extra) <= 1000 and _pair_within_tolerance(extra, missing, float_positions), \
            f"unexpected {extra[:3]}, missing {missing[:3]}"
