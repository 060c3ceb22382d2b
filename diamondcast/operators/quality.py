"""Load-quality audits of the delivered logs.

Each audit is a grouped aggregation with map-side combining; counts of exact
repeats use a two-level aggregation (rows grouped by every column, then by
file), so no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.functions import columns as C

REPORT_COLUMNS = ["table_name", "source_file", "season", "rows", "exact_repeats", "null_dates", "bad_side",
                  "null_win", "null_starter_flag"]


def _file_report(df: DataFrame, table: str) -> DataFrame:
    is_team = table == "teamstats"
    flags = [
        F.col("date").isNull().cast("long").alias("_nd"),
        (~F.coalesce(C.side_flag("vishome").isin("h", "v"), F.lit(False))).cast("long").alias("_bs")
        if is_team else F.lit(0).cast("long").alias("_bs"),
        F.col("win").isNull().cast("long").alias("_nw") if is_team else F.lit(0).cast("long").alias("_nw"),
        F.lit(0).cast("long").alias("_ns") if is_team else F.col("p_seq").isNull().cast("long").alias("_ns"),
    ]
    # Identical rows share every column, flags included, so one grouping by
    # all columns gives each distinct row with its copy count.
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = distinct.select("source_file", "_copies", *flags)
    return distinct.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("exact_repeats"),
        F.sum(F.col("_nd") * F.col("_copies")).alias("null_dates"),
        F.sum(F.col("_bs") * F.col("_copies")).alias("bad_side"),
        F.sum(F.col("_nw") * F.col("_copies")).alias("null_win"),
        F.sum(F.col("_ns") * F.col("_copies")).alias("null_starter_flag"),
    ).select(F.lit(table).alias("table_name"), "source_file", C.season_of_file("source_file").alias("season"),
             *REPORT_COLUMNS[3:])


def ingest_quality_report(teamstats: DataFrame, pitching: DataFrame) -> DataFrame:
    """Per delivered file of both logs: rows, repeats and unusable values."""
    return _file_report(teamstats, "teamstats").unionByName(_file_report(pitching, "pitching"))


def duplicate_team_keys(teamstats: DataFrame) -> DataFrame:
    """Game sides delivered more than once: exact repeats versus corrections."""
    trimmed = teamstats.withColumn("gid", C.game_id("gid"))
    versions = trimmed.groupBy(*trimmed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("gid", "team")
        .agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") >= 2)
    )


def starter_coverage(teamstats: DataFrame, pitching: DataFrame) -> DataFrame:
    """Game sides with no start row, or with several."""
    keys = teamstats.select(C.game_id("gid").alias("gid"), "team").distinct()
    starts = (
        pitching.where(F.col("p_seq") == 1)
        .groupBy(C.game_id("gid").alias("gid"), "team")
        .agg(F.count(F.lit(1)).alias("starts"), F.sort_array(F.collect_set("id")).alias("starter_ids"))
    )
    return (
        keys.join(starts, ["gid", "team"], "left")
        .select(
            "gid", "team", F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
            F.coalesce("starter_ids", F.array().cast("array<string>")).alias("starter_ids"),
        )
        .where(F.col("starts") != 1)
    )


def unknown_team_rows(teamstats: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows whose team or opponent is listed by no circuit, per code and season."""
    known = teams.select(F.col("team").alias("_k")).distinct()
    rows = teamstats.select("team", "opp", C.season_of_file("source_file").alias("season"))
    kt = known.withColumnRenamed("_k", "_kt")
    ko = known.withColumnRenamed("_k", "_ko")
    rows = rows.join(kt, rows["team"] == kt["_kt"], "left").join(ko, rows["opp"] == ko["_ko"], "left")
    team_unknown = F.col("_kt").isNull()
    opp_unknown = F.col("_ko").isNull() & ~(team_unknown & (F.col("opp") == F.col("team")))
    codes = F.array(
        F.when(team_unknown, F.struct(F.col("team").alias("code"), F.lit(1).alias("as_team"))),
        F.when(opp_unknown, F.struct(F.col("opp").alias("code"), F.lit(0).alias("as_team"))),
    )
    exploded = rows.select("season", F.explode(F.filter(codes, lambda x: x.isNotNull())).alias("u"))
    return exploded.groupBy(F.col("u.code").alias("code"), "season").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("u.as_team").cast("long").alias("as_team")
    )


def late_arrivals(teamstats: DataFrame, pitching: DataFrame, days: int = 30) -> DataFrame:
    """Per file: rows loaded more than ``days`` after their game, and the worst delay."""
    def one(df: DataFrame, table: str) -> DataFrame:
        delay = F.datediff(C.utc_date("loaded_at"), C.game_date("date")).cast("long")
        return (
            df.select("source_file", delay.alias("delay"))
            .where(F.col("delay") > days)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay"))
            .select(F.lit(table).alias("table_name"), "source_file", "late_rows", "max_delay")
        )

    return one(teamstats, "teamstats").unionByName(one(pitching, "pitching"))


MODEL_NAMES = ("boosted", "forest", "neural")


def request_validation(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per request and problem; requests without problems give none."""
    listed = teams.select("circuit_id", "team")
    out = requests
    for side in ("home", "vis"):
        t = listed.select(F.col("circuit_id").alias(f"_{side}_c"), F.col("team").alias(f"_{side}_t"))
        out = out.join(
            t, (out["circuit_id"] == t[f"_{side}_c"]) & (out[f"{side}_team"] == t[f"_{side}_t"]), "left"
        )
    problems = F.array(
        F.when(F.col("home_team") == F.col("vis_team"), F.lit("same_team")),
        F.when(F.col("_home_t").isNull(), F.lit("unknown_home")),
        F.when(F.col("_vis_t").isNull(), F.lit("unknown_vis")),
        F.when(F.col("model").isNull() | ~F.col("model").isin(*MODEL_NAMES), F.lit("unknown_model")),
    )
    return out.select("request_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def store_requests(requests: DataFrame, problems: DataFrame, path: str) -> None:
    """Write requests with problems to ``path``/quarantined and all others to ``path``/valid."""
    bad = problems.select("request_id").distinct()
    requests.join(bad, "request_id", "left_semi").write.parquet(f"{path}/quarantined")
    requests.join(bad, "request_id", "left_anti").write.parquet(f"{path}/valid")


def win_token_audit(teamstats: DataFrame) -> DataFrame:
    return teamstats.groupBy("source_file", "win").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "target", C.win_target("win")
    )


def side_flag_audit(teamstats: DataFrame) -> DataFrame:
    return (
        teamstats.groupBy("vishome").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("side", C.side_flag("vishome"))
        .withColumn("usable", F.coalesce(F.col("side").isin("h", "v"), F.lit(False)))
    )


def date_format_audit(teamstats: DataFrame, pitching: DataFrame) -> DataFrame:
    """Per file: compact dates, ISO dates, missing dates and anything else."""
    def one(df: DataFrame, table: str) -> DataFrame:
        d = F.col("date")
        compact = C.is_compact_date(d)
        iso = C.is_iso_date(d)
        return df.groupBy("source_file").agg(
            F.sum(F.coalesce(compact, F.lit(False)).cast("long")).alias("compact"),
            F.sum(F.coalesce(iso, F.lit(False)).cast("long")).alias("iso"),
            F.sum(d.isNull().cast("long")).alias("null_dates"),
            F.sum((d.isNotNull() & ~F.coalesce(compact, F.lit(False)) & ~F.coalesce(iso, F.lit(False)))
                  .cast("long")).alias("other"),
        ).select(F.lit(table).alias("table_name"), "source_file", "compact", "iso", "null_dates", "other")

    return one(teamstats, "teamstats").unionByName(one(pitching, "pitching"))


def check_dates(audit: DataFrame) -> DataFrame:
    """Fail the load when any file holds a date in neither accepted layout."""
    bad = audit.where(F.col("other") > 0).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"{r['table_name']} file {r['source_file']} holds {r['other']} unreadable dates")
    return audit



def _sql():
    from diamondcast.functions import sql as Q

    tcols = ", ".join(Q.TEAMSTATS_COLUMNS)
    pcols = ", ".join(Q.PITCHING_COLUMNS)
    report = f"""
WITH t AS (
  SELECT source_file, count(*) AS rows, count(*) - (SELECT 0) AS _r,
         CAST(sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dates,
         CAST(sum(CASE WHEN coalesce({Q.side()} IN ('h', 'v'), false) THEN 0 ELSE 1 END) AS BIGINT) AS bad_side,
         CAST(sum(CASE WHEN win IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_win,
         CAST(0 AS BIGINT) AS null_starter_flag
  FROM teamstats GROUP BY source_file
), td AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT {tcols} FROM teamstats) GROUP BY source_file),
p AS (
  SELECT source_file, count(*) AS rows,
         CAST(sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dates,
         CAST(0 AS BIGINT) AS bad_side, CAST(0 AS BIGINT) AS null_win,
         CAST(sum(CASE WHEN p_seq IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_starter_flag
  FROM pitching GROUP BY source_file
), pd AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT {pcols} FROM pitching) GROUP BY source_file)
SELECT 'teamstats' AS table_name, t.source_file, {Q.season('t.source_file')} AS season, rows,
       rows - d AS exact_repeats, null_dates, bad_side, null_win, null_starter_flag
FROM t JOIN td USING (source_file)
UNION ALL
SELECT 'pitching', p.source_file, {Q.season('p.source_file')}, rows, rows - d, null_dates, bad_side, null_win,
       null_starter_flag
FROM p JOIN pd USING (source_file)
"""
    rest = ", ".join(c for c in Q.TEAMSTATS_COLUMNS if c != "gid")
    dup = f"""
WITH t AS (SELECT {Q.strip('gid')} AS gid, {rest} FROM teamstats)
SELECT gid, team, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM t t2 WHERE t2.gid = t.gid
       AND t2.team = t.team)) AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM t GROUP BY gid, team HAVING count(*) >= 2
"""
    coverage = f"""
WITH k AS (SELECT DISTINCT {Q.strip('gid')} AS gid, team FROM teamstats),
s AS (SELECT {Q.strip('gid')} AS gid, team, count(*) AS starts, list_sort(list_distinct(list(id))) AS ids
      FROM pitching WHERE p_seq = 1 GROUP BY ALL)
SELECT k.gid, k.team, CAST(coalesce(s.starts, 0) AS BIGINT) AS starts,
       coalesce(s.ids, CAST([] AS VARCHAR[])) AS starter_ids
FROM k LEFT JOIN s ON k.gid = s.gid AND k.team = s.team
WHERE coalesce(s.starts, 0) <> 1
"""
    unknown = f"""
WITH known AS (SELECT DISTINCT team FROM ({Q.CIRCUIT_TEAMS})),
r AS (SELECT team, opp, {Q.season()} AS season,
             team NOT IN (SELECT team FROM known) AS tu, opp NOT IN (SELECT team FROM known) AS ou FROM teamstats),
c AS (
  SELECT team AS code, season, 1 AS as_team FROM r WHERE tu
  UNION ALL SELECT opp, season, 0 FROM r WHERE ou AND NOT (tu AND opp = team)
)
SELECT code, season, count(*) AS rows, CAST(sum(as_team) AS BIGINT) AS as_team FROM c GROUP BY ALL
"""
    late = f"""
SELECT table_name, source_file, count(*) AS late_rows, max(delay) AS max_delay FROM (
  SELECT 'teamstats' AS table_name, source_file,
         CAST(date_diff('day', {Q.game_date('date')}, CAST(timezone('UTC', loaded_at) AS DATE)) AS BIGINT) AS delay
  FROM teamstats
  UNION ALL
  SELECT 'pitching', source_file,
         CAST(date_diff('day', {Q.game_date('date')}, CAST(timezone('UTC', loaded_at) AS DATE)) AS BIGINT)
  FROM pitching
) WHERE delay > 30 GROUP BY ALL
"""
    validation = f"""
WITH ct AS ({Q.CIRCUIT_TEAMS}),
r AS (
  SELECT r.*, h.team AS ht, v.team AS vt FROM requests r
  LEFT JOIN ct h ON r.circuit_id = h.circuit_id AND r.home_team = h.team
  LEFT JOIN ct v ON r.circuit_id = v.circuit_id AND r.vis_team = v.team
)
SELECT request_id, 'same_team' AS problem FROM r WHERE home_team = vis_team
UNION ALL SELECT request_id, 'unknown_home' FROM r WHERE ht IS NULL
UNION ALL SELECT request_id, 'unknown_vis' FROM r WHERE vt IS NULL
UNION ALL SELECT request_id, 'unknown_model' FROM r WHERE model IS NULL OR model NOT IN ('boosted', 'forest', 'neural')
"""
    tokens = f"SELECT source_file, win, count(*) AS rows, {Q.target()} AS target FROM teamstats GROUP BY source_file, win"
    sides = (f"SELECT vishome, count(*) AS rows, {Q.side()} AS side, coalesce({Q.side()} IN ('h', 'v'), false) AS usable "
             f"FROM teamstats GROUP BY vishome")
    compact = "(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)"
    iso = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"
    one = (f"CAST(sum(CASE WHEN coalesce({compact}, false) THEN 1 ELSE 0 END) AS BIGINT) AS compact, "
           f"CAST(sum(CASE WHEN coalesce({iso}, false) THEN 1 ELSE 0 END) AS BIGINT) AS iso, "
           f"CAST(sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dates, "
           f"CAST(sum(CASE WHEN date IS NOT NULL AND NOT coalesce({compact}, false) AND NOT coalesce({iso}, false) "
           f"THEN 1 ELSE 0 END) AS BIGINT) AS other")
    dates = (f"SELECT 'teamstats' AS table_name, source_file, {one} FROM teamstats GROUP BY source_file "
             f"UNION ALL SELECT 'pitching', source_file, {one} FROM pitching GROUP BY source_file")
    return report, dup, coverage, unknown, late, validation, tokens, sides, dates


# Plain SQL restating each audit.
(INGEST_QUALITY_REPORT_SQL, DUPLICATE_TEAM_KEYS_SQL, STARTER_COVERAGE_SQL, UNKNOWN_TEAM_ROWS_SQL, LATE_ARRIVALS_SQL,
 REQUEST_VALIDATION_SQL, WIN_TOKEN_AUDIT_SQL, SIDE_FLAG_AUDIT_SQL, DATE_FORMAT_AUDIT_SQL) = _sql()
