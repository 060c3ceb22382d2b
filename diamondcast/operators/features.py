"""Model inputs built from the two sides of a pairing.

The same column definitions serve training (pairs of real games) and scoring
(pairs of team snapshots), so the two can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondcast.functions import columns as C

# Model input order of the full feature set (17 columns).
FULL_FEATURES = [
    "diff_win_rate", "diff_pyth", "diff_run_diff", "diff_sp_era", "diff_sp_whip",
    "home_pre_win_rate", "vis_pre_win_rate", "home_pyth", "vis_pyth",
    "home_roll_b_r", "vis_roll_b_r", "home_roll_p_r", "vis_roll_p_r",
    "home_sp_era", "vis_sp_era", "home_sp_whip", "vis_sp_whip",
]

# Model input order of the team-only feature set (15 columns).
TEAM_FEATURES = [
    "diff_win_rate", "diff_pyth", "diff_run_diff",
    "home_pre_win_rate", "vis_pre_win_rate", "home_pyth", "vis_pyth",
    "home_roll_b_r", "vis_roll_b_r", "home_roll_p_r", "vis_roll_p_r",
    "home_roll_b_h", "vis_roll_b_h", "home_roll_d_e", "vis_roll_d_e",
]

# State of a team that has no row in a snapshot: win rate, runs for, runs
# against, hits, errors, starter ERA, starter WHIP.
DEFAULT_STATE = {
    "pre_win_rate": 0.5, "roll_b_r": 4.0, "roll_p_r": 4.0, "roll_b_h": 8.0,
    "roll_d_e": 0.5, "sp_era": 4.5, "sp_whip": 1.35,
}


def _c(prefix: str, name: str) -> Column:
    return F.col(f"{prefix}_{name}")


def side_pyth(prefix: str, guarded: bool = False) -> Column:
    rs, ra = _c(prefix, "roll_b_r"), _c(prefix, "roll_p_r")
    return C.pythagorean_guarded(rs, ra) if guarded else C.pythagorean(rs, ra)


def pair_columns(with_starters: bool = True, pyth_given: bool = False) -> dict[str, Column]:
    """Feature expressions over ``home_*`` and ``vis_*`` input columns.

    With ``pyth_given`` the sides' ``home_pyth``/``vis_pyth`` are read from
    the input; otherwise they are computed with the stabilized formula.
    Every value is made finite (NULL, NaN and infinities become 0).
    """
    hp = F.col("home_pyth") if pyth_given else side_pyth("home")
    vp = F.col("vis_pyth") if pyth_given else side_pyth("vis")
    run_diff = (_c("home", "roll_b_r") - _c("home", "roll_p_r")) - (_c("vis", "roll_b_r") - _c("vis", "roll_p_r"))
    out = {
        "diff_win_rate": _c("home", "pre_win_rate") - _c("vis", "pre_win_rate"),
        "diff_pyth": hp - vp,
        "diff_run_diff": run_diff,
    }
    if with_starters:
        out["diff_sp_era"] = _c("home", "sp_era") - _c("vis", "sp_era")
        out["diff_sp_whip"] = _c("home", "sp_whip") - _c("vis", "sp_whip")
    out["home_pyth"], out["vis_pyth"] = hp, vp
    stats = ["pre_win_rate", "roll_b_r", "roll_p_r"]
    stats += ["sp_era", "sp_whip"] if with_starters else ["roll_b_h", "roll_d_e"]
    for s in stats:
        for side in ("home", "vis"):
            out[f"{side}_{s}"] = _c(side, s)
    return {k: C.finite_or_zero(v).alias(k) for k, v in out.items()}


def matchup_differentials(matchups: DataFrame) -> DataFrame:
    """Home-minus-visitor differences for every paired game."""
    f = pair_columns(with_starters=True)
    return matchups.select(
        F.col("home_gid").alias("gid"), "home_team", "vis_team",
        f["home_pyth"], f["vis_pyth"], f["diff_win_rate"], f["diff_pyth"], f["diff_run_diff"],
        f["diff_sp_era"], f["diff_sp_whip"],
    )


def model_feature_table(matchups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 17 features and the home-win label of every paired game."""
    f = pair_columns(with_starters=True)
    return matchups.select(
        F.col("home_gid").alias("gid"), F.col("home_season").alias("season"),
        *[f[n] for n in FULL_FEATURES], F.col("home_target").alias("label"), *keep,
    )


def team_only_feature_table(matchups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15 team-only features and the home-win label of every paired game."""
    f = pair_columns(with_starters=False)
    return matchups.select(
        F.col("home_gid").alias("gid"), F.col("home_season").alias("season"),
        *[f[n] for n in TEAM_FEATURES], F.col("home_target").alias("label"), *keep,
    )


def attach_states(pairs: DataFrame, snapshot: DataFrame, stats: list[str], defaults: bool = True) -> DataFrame:
    """Look up each side's snapshot row by exact team code.

    With ``defaults``, a code missing from the snapshot takes
    :data:`DEFAULT_STATE`. The snapshot has one row per team, so it is small
    next to the pairs; Spark broadcasts it when its measured size allows.
    """
    out = pairs
    for side in ("home", "vis"):
        snap = snapshot.select(
            F.col("team").alias(f"_{side}_key"), *[F.col(s).alias(f"_{side}_{s}") for s in stats]
        )
        out = out.join(snap, out[f"{side}_team"] == snap[f"_{side}_key"], "left")
        for s in stats:
            v = F.col(f"_{side}_{s}")
            if defaults and s in DEFAULT_STATE:
                v = F.coalesce(v, F.lit(DEFAULT_STATE[s]))
            out = out.withColumn(f"{side}_{s}", v)
        out = out.drop(f"_{side}_key", *[f"_{side}_{s}" for s in stats])
    return out


def request_features(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The 17 model features of every requested pair from the team snapshot."""
    stats = ["pre_win_rate", "roll_b_r", "roll_p_r", "sp_era", "sp_whip"]
    states = attach_states(requests, snapshot, stats)
    f = pair_columns(with_starters=True)
    return states.select("request_id", *[f[n] for n in FULL_FEATURES])


def _sql():
    from diamondcast.functions import sql as Q
    from diamondcast.operators.matchups import MATCHUP_FEATURE_BUILD_SQL

    def exprs(with_starters: bool) -> dict[str, str]:
        hp = Q.pyth("home_roll_b_r", "home_roll_p_r")
        vp = Q.pyth("vis_roll_b_r", "vis_roll_p_r")
        e = {
            "diff_win_rate": "home_pre_win_rate - vis_pre_win_rate",
            "diff_pyth": f"{hp} - {vp}",
            "diff_run_diff": "(home_roll_b_r - home_roll_p_r) - (vis_roll_b_r - vis_roll_p_r)",
            "diff_sp_era": "home_sp_era - vis_sp_era",
            "diff_sp_whip": "home_sp_whip - vis_sp_whip",
            "home_pyth": hp, "vis_pyth": vp,
        }
        for s in ["pre_win_rate", "roll_b_r", "roll_p_r", "sp_era", "sp_whip", "roll_b_h", "roll_d_e"]:
            for side in ("home", "vis"):
                e[f"{side}_{s}"] = f"{side}_{s}"
        return {k: f"{Q.finite(v)} AS {k}" for k, v in e.items()}

    e = exprs(True)
    m = f"WITH m AS ({MATCHUP_FEATURE_BUILD_SQL})"
    diffs = f"""{m}
SELECT home_gid AS gid, home_team, vis_team, {', '.join(e[k] for k in ['home_pyth', 'vis_pyth', 'diff_win_rate',
    'diff_pyth', 'diff_run_diff', 'diff_sp_era', 'diff_sp_whip'])} FROM m"""
    full = f"""{m}
SELECT home_gid AS gid, home_season AS season, {', '.join(e[k] for k in FULL_FEATURES)}, home_target AS label FROM m"""
    team = f"""{m}
SELECT home_gid AS gid, home_season AS season, {', '.join(e[k] for k in TEAM_FEATURES)}, home_target AS label FROM m"""
    return diffs, full, team


# Plain SQL restating differentials, 17-feature table and 15-feature table.
MATCHUP_DIFFERENTIALS_SQL, MODEL_FEATURE_TABLE_SQL, TEAM_ONLY_FEATURE_TABLE_SQL = _sql()


def _request_sql():
    from diamondcast.functions import sql as Q
    from diamondcast.operators.snapshots import TEAM_SNAPSHOT_SQL

    d = DEFAULT_STATE
    side = []
    for p in ("home", "vis"):
        for s in ["pre_win_rate", "roll_b_r", "roll_p_r", "sp_era", "sp_whip"]:
            side.append(f"coalesce({p[0]}.{s}, {d[s]!r}e0) AS {p}_{s}")
    hp = Q.pyth("home_roll_b_r", "home_roll_p_r")
    vp = Q.pyth("vis_roll_b_r", "vis_roll_p_r")
    e = {
        "diff_win_rate": "home_pre_win_rate - vis_pre_win_rate", "diff_pyth": f"{hp} - {vp}",
        "diff_run_diff": "(home_roll_b_r - home_roll_p_r) - (vis_roll_b_r - vis_roll_p_r)",
        "diff_sp_era": "home_sp_era - vis_sp_era", "diff_sp_whip": "home_sp_whip - vis_sp_whip",
        "home_pyth": hp, "vis_pyth": vp,
    }
    cols = ", ".join(f"{Q.finite(e.get(k, k))} AS {k}" for k in FULL_FEATURES)
    return f"""
WITH s AS ({TEAM_SNAPSHOT_SQL}),
x AS (SELECT r.request_id, {', '.join(side)} FROM requests r
      LEFT JOIN s h ON r.home_team = h.team LEFT JOIN s v ON r.vis_team = v.team)
SELECT request_id, {cols} FROM x
"""


# Plain SQL restating 17 features of every requested pair.
REQUEST_FEATURES_SQL = _request_sql()
