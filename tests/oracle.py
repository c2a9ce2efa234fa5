"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

The Spark rows are written to a fresh Parquet folder and DuckDB checks multiset
equality with ``EXCEPT ALL`` in both directions, doubles rounded to six places.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = ["answer_records", "answer_taxonomy", "append_lines", "task_labels", "rid_vectors", "respondent_rids"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(data_dir: str, sql: str):
    return connect(data_dir).sql(sql).df()


def _rounded(con, rel_name: str) -> str:
    cols = con.sql(f"DESCRIBE {rel_name}").fetchall()
    parts = []
    for name, typ, *_ in cols:
        q = '"' + name.replace('"', '""') + '"'
        if typ in ("DOUBLE", "FLOAT"):
            parts.append(f"CASE WHEN isnan({q}) THEN 'NaN'::DOUBLE ELSE round({q}, 6) END AS {q}")
        elif typ.startswith("TIMESTAMP"):
            parts.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
        else:
            parts.append(q)
    return f"SELECT {', '.join(parts)} FROM {rel_name}"


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Multiset equality of rows; the column names must match in order."""
    out = tempfile.mkdtemp(prefix="panelkit-cmp-")
    spark_df.write.mode("overwrite").parquet(out)
    con = connect(data_dir)
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    got_cols = [r[0] for r in con.sql("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.sql("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = _rounded(con, "got"), _rounded(con, "want")
    extra = con.sql(f"({g}) EXCEPT ALL ({w})").fetchall()
    missing = con.sql(f"({w}) EXCEPT ALL ({g})").fetchall()
    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.sql("SELECT count(*) FROM want").fetchall()[0][0]
    if extra or missing:
        raise AssertionError(f"{n_got} vs {n_want} rows; extra {extra[:5]}; missing {missing[:5]}")
    return n_got
