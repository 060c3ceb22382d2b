"""Test tables: small hand-built game logs (made up for the tests) and the given ones."""

import datetime as dt
import math
import os

import duckdb

from diamondcast.sources.schemas import PITCHING_SCHEMA, TEAMSTATS_SCHEMA

TABLES = ["teamstats", "pitching", "circuits", "team_names", "requests", "bracket_slots"]
LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)


def table(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def pitching(spark, rows):
    base = {"team": "T00", "p_seq": 1, "source_file": "AAA/2024pitching.csv", "loaded_at": LOADED}
    out = []
    for i, r in enumerate(rows):
        x = {**base, "gid": f"G{i:05d}", **r}
        out.append(x)
    return table(spark, PITCHING_SCHEMA, out)


def teamstats(spark, rows):
    base = {"opp": "T01", "park": "T00", "vishome": "h", "win": "N", "source_file": "AAA/2024teamstats.csv",
            "loaded_at": LOADED}
    return table(spark, TEAMSTATS_SCHEMA, [{**base, **r} for r in rows])


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows):
    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=repr)
