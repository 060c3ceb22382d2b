"""Declared schemas of the delivered game logs."""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()

_BATTING = ["b_pa", "b_ab", "b_r", "b_h", "b_d", "b_t", "b_hr", "b_rbi", "b_w", "b_k", "b_sb", "b_lob"]
_PITCHING_AGAINST = ["p_ipouts", "p_r", "p_er", "p_h", "p_hr", "p_w", "p_k"]
_FIELDING = ["d_po", "d_a", "d_e", "d_dp"]

TEAMSTATS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["gid", "team", "opp", "date", "vishome", "win", "park"]]
    + [T.StructField(n, _LONG) for n in _BATTING + _PITCHING_AGAINST + _FIELDING]
    + [
        T.StructField("comment", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PITCHING_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["gid", "team", "id", "date"]]
    + [T.StructField("p_seq", T.IntegerType())]
    + [T.StructField(n, _LONG) for n in ["p_ipouts", "p_bfp", "p_h", "p_hr", "p_r", "p_er", "p_w", "p_k"]]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

SCHEMAS = {"teamstats": TEAMSTATS_SCHEMA, "pitching": PITCHING_SCHEMA}
