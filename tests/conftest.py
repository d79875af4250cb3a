"""Shared fixtures: one local session, the data folders, and an SQL comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of tables under the test data root (for example ``sf0.001`` or ``odd``)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("trellis-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trellis-test-ckpt-"))
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    """Collect a DataFrame as sorted, normalised tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(sql: str, folder: str, tables: list[str]):
    """Run DuckDB SQL over views named after the parquet tables of ``folder``."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=_key)


def _compare_sql(got_cols, want_cols, types, tol):
    exact = [c for c, t in zip(got_cols, types) if t not in ("DOUBLE", "FLOAT", "DOUBLE[]", "FLOAT[]")]
    floats = [c for c, t in zip(got_cols, types) if t in ("DOUBLE", "FLOAT")]
    lists = [c for c, t in zip(got_cols, types) if t in ("DOUBLE[]", "FLOAT[]")]
    part = ", ".join(f'"{c}"' for c in exact) or "1"
    order = ", ".join([f'round("{c}", 4)' for c in floats] + [f'CAST("{c}" AS VARCHAR)' for c in lists]) or "1"
    rename = ", ".join(f'"{w}" AS "{g}"' for g, w in zip(got_cols, want_cols))
    on = " AND ".join([f'g."{c}" IS NOT DISTINCT FROM w."{c}"' for c in exact] + ["g._rn = w._rn"])
    bad = ["g._rn IS NULL", "w._rn IS NULL"]
    for c in floats:
        bad.append(f'((g."{c}" IS NULL) <> (w."{c}" IS NULL))')
        bad.append(f'abs(g."{c}" - w."{c}") > {tol} * greatest(1, abs(w."{c}"))')
    for c in lists:
        bad.append(f'((g."{c}" IS NULL) <> (w."{c}" IS NULL))')
        bad.append(f'len(g."{c}") <> len(w."{c}")')
        bad.append(f'list_max(list_transform(list_zip(g."{c}", w."{c}"), lambda x: abs(x[1] - x[2]))) > {tol}')
    return f"""
WITH g AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn FROM got),
w0 AS (SELECT {rename} FROM want),
w AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn FROM w0)
SELECT g.*, w.* FROM g FULL JOIN w ON {on} WHERE {" OR ".join(bad)} LIMIT 5"""


def assert_matches_sql(df, sql: str, folder: str, tables: list[str], tol: float = 2e-6):
    """The rows of ``df`` equal those of ``sql`` as multisets, floats within ``tol``.

    The Spark result is written to parquet and compared inside DuckDB, so
    large results never pass through Python.
    """
    out = tempfile.mkdtemp(prefix="trellis-got-")
    df.write.mode("overwrite").parquet(out + "/got")
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/got/*.parquet')")
    got_desc = con.execute("DESCRIBE got").fetchall()
    want_desc = con.execute("DESCRIBE want").fetchall()
    assert len(got_desc) == len(want_desc), (got_desc, want_desc)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, f"{n_got} rows, expected {n_want}"
    sql_cmp = _compare_sql([d[0] for d in got_desc], [d[0] for d in want_desc], [d[1] for d in got_desc], tol)
    diff = con.execute(sql_cmp).fetchall()
    assert not diff, diff


def assert_same_rows(got, want, tol=2e-6):
    """Equal multisets of rows, floats compared with a tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)
