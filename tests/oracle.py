"""Compare a Spark job with a SQL statement run by DuckDB over the same Parquet tables.

The Spark result is written to Parquet and both sides are compared inside DuckDB as
multisets (EXCEPT ALL in both directions), with doubles rounded to 6 places.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb

_SCRATCH = tempfile.mkdtemp(prefix="hubscope-oracle-")
_COUNTER = [0]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _select_list(con, relation: str, cols: list[str]) -> str:
    types = {r[0].lower(): r[1] for r in con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()}
    out = []
    for c in cols:
        t = types[c.lower()]
        q = f'"{c}"'
        if t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            out.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        elif t.startswith("TIMESTAMP"):
            out.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
        elif t in ("INTEGER", "BIGINT", "SMALLINT", "TINYINT", "HUGEINT", "UBIGINT"):
            out.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def compare(df, sql: str, tables_dir: str, max_show: int = 8) -> None:
    """Assert that ``df`` and ``sql`` hold the same rows (same column names, any order)."""
    _COUNTER[0] += 1
    path = os.path.join(_SCRATCH, f"result{_COUNTER[0]}")
    df.write.mode("overwrite").parquet(path)
    con = connect(tables_dir)
    con.execute(f"CREATE VIEW spark_out AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE oracle_out AS {sql}")
    s_cols = [r[0] for r in con.execute("DESCRIBE SELECT * FROM spark_out").fetchall()]
    d_cols = [r[0] for r in con.execute("DESCRIBE SELECT * FROM oracle_out").fetchall()]
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_sel = _select_list(con, "spark_out", s_cols)
    d_sel = _select_list(con, "oracle_out", s_cols)
    only_s = con.execute(f"SELECT {s_sel} FROM spark_out EXCEPT ALL SELECT {d_sel} FROM oracle_out").fetchall()
    only_d = con.execute(f"SELECT {d_sel} FROM oracle_out EXCEPT ALL SELECT {s_sel} FROM spark_out").fetchall()
    n_s = con.execute("SELECT count(*) FROM spark_out").fetchall()[0][0]
    n_d = con.execute("SELECT count(*) FROM oracle_out").fetchall()[0][0]
    msg = (f"spark {n_s} rows, sql {n_d} rows\nonly spark: {sorted(only_s, key=repr)[:max_show]}\n"
           f"only sql: {sorted(only_d, key=repr)[:max_show]}")
    assert not only_s and not only_d, msg
