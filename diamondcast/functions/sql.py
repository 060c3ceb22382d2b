"""SQL fragments that restate the column rules of :mod:`.columns` in plain SQL.

They let a query's result be checked against a straightforward SQL statement
run by an independent engine (DuckDB) over the same tables; the jobs
themselves never use them.
"""

from __future__ import annotations

from diamondcast.sources.schemas import PITCHING_SCHEMA, TEAMSTATS_SCHEMA


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def game_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
    )


def season(x: str = "source_file") -> str:
    return f"CAST(regexp_extract({x}, '([0-9]{{4}})[^/]*$', 1) AS INTEGER)"


def circuit(x: str = "source_file") -> str:
    return f"split_part({x}, '/', 1)"


def target(x: str = "win") -> str:
    return f"CASE WHEN upper({x}) IN ('Y', 'W', '1', 'TRUE') THEN 1 ELSE 0 END"


def side(x: str = "vishome") -> str:
    return f"lower({strip(x)})"


def finite(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR NOT isfinite({x}) THEN 0e0 ELSE {x} END"


def pyth(rs: str, ra: str) -> str:
    return f"(pow({rs}, 1.83e0) / (pow({rs}, 1.83e0) + pow({ra}, 1.83e0) + 1e-9))"


def pyth_guarded(rs: str, ra: str) -> str:
    d = f"(pow({rs}, 1.83e0) + pow({ra}, 1.83e0))"
    return f"(CASE WHEN {d} > 0 AND isfinite({d}) THEN pow({rs}, 1.83e0) / {d} ELSE 0.5e0 END)"


def era(er: str, outs: str, has: str) -> str:
    return f"(CASE WHEN NOT ({has}) OR {er} IS NULL OR {outs} IS NULL OR {outs} = 0 THEN 4.5e0 ELSE 27e0 * {er} / {outs} END)"


def whip(h: str, w: str, outs: str, has: str) -> str:
    return (
        f"(CASE WHEN NOT ({has}) OR {h} IS NULL OR {w} IS NULL OR {outs} IS NULL THEN 1.35e0 "
        f"WHEN {outs} = 0 AND {h} + {w} = 0 THEN 1.35e0 WHEN {outs} = 0 THEN 4.5e0 "
        f"ELSE 3e0 * ({h} + {w}) / {outs} END)"
    )


TEAMSTATS_COLUMNS = TEAMSTATS_SCHEMA.fieldNames()
PITCHING_COLUMNS = PITCHING_SCHEMA.fieldNames()

# Listed teams of every circuit with league, division and hierarchy position.
CIRCUIT_TEAMS = """
SELECT circuit_id, circuit_code, team, league, division,
       CAST(row_number() OVER (PARTITION BY circuit_id ORDER BY li, di, ti) - 1 AS INTEGER) AS team_ord
FROM (
  SELECT circuit_id, circuit_code, li, league, di, dv.division AS division,
         unnest(range(len(dv.teams))) AS ti, unnest(dv.teams) AS team
  FROM (
    SELECT circuit_id, circuit_code, li, lg.league AS league,
           unnest(range(len(lg.divisions))) AS di, unnest(lg.divisions) AS dv
    FROM (SELECT circuit_id, circuit_code, unnest(range(len(leagues))) AS li, unnest(leagues) AS lg FROM circuits)
  )
)
"""
