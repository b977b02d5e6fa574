import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = __import__("ctrlane.session", fromlist=["build_session"]).build_session

TABLES = ["train_impressions", "test_impressions", "submission_template", "model_predictions",
          "cleaning_plan", "column_recommendations", "typed_plan", "category_maps", "run_metrics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "ck"),
                            extra={"spark.ctrlane.output.dir": os.path.join(scratch, "out")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def assert_matches_sql(df, sql: str, data_dir: str, key: list[str], rel: float = 1e-6):
    """Compare a Spark result with DuckDB SQL: same columns, rows keyed by ``key``."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [cols.index(k) for k in key] if key else []
    g = {tuple(r[i] for i in idx): r for r in got}
    e = {tuple(r[i] for i in idx): r for r in expected}
    assert len(g) == len(got), "duplicate keys in Spark output"
    assert set(g) == set(e), list(set(g) ^ set(e))[:5]
    for k, erow in e.items():
        grow = g[k]
        for c, a, b in zip(cols, grow, erow):
            if isinstance(a, list) and isinstance(b, list):
                assert len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b)), (k, c)
            elif isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, c, a, b)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (k, c, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (k, c, a, b)
            else:
                if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
                    a, b = a.replace(tzinfo=None), b.replace(tzinfo=None)
                assert a == b or str(a) == str(b), (k, c, a, b)
