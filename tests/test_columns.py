import datetime as dt

import pytest
from pyspark.sql import functions as F

from diamondcast.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("token", ["y", "W", "1", "true", "Y", "TRUE"])
def test_win_tokens(spark, token):
    assert one(spark, C.win_target("v"), token) == 1


@pytest.mark.parametrize("token", ["N", "0", "1.0", "yes", " Y", None, "L", "false"])
def test_non_win_tokens(spark, token):
    assert one(spark, C.win_target("v"), token) == 0


@pytest.mark.parametrize("raw,side", [("h", "h"), ("H", "h"), (" h ", "h"), ("v\t", "v"), ("n", "n"), (None, None)])
def test_side_flag_strips_tabs(spark, raw, side):
    assert one(spark, C.side_flag("v"), raw) == side


@pytest.mark.parametrize("raw,want", [
    ("20240401", dt.date(2024, 4, 1)), ("2024-04-01", dt.date(2024, 4, 1)),
    (None, None), ("2024/04/01", None), ("20240231", None), ("240401", None),
])
def test_game_date(spark, raw, want):
    assert one(spark, C.game_date("v"), raw) == want


@pytest.mark.parametrize("raw", ["20240401\n", "2024-04-01\n", " 2024-04-01", "2024-4-1", "2023-02-29", "2024-00-10", ""])
def test_game_date_takes_whole_texts_only(spark, raw):
    assert one(spark, C.game_date("v"), raw) is None


def test_game_date_reads_no_date_patterns(spark):
    # Reading a day by its pattern takes most of the time of a pass over a log.
    plan = spark.createDataFrame([("20240401",)], "v string").select(C.game_date("v"))._jdf.queryExecution().toString()
    assert "gettimestamp" not in plan.lower() and "to_date" not in plan.lower()


def test_strict_date_fails_on_other_layout(spark):
    with pytest.raises(Exception):
        one(spark, C.strict_game_date("v"), "04/01/2024")


def test_season_from_file_name_not_folder(spark):
    assert one(spark, C.season_of_file("v"), "2019/2013teamstats.csv") == 2013
    assert one(spark, C.season_of_file("v"), "0S5/2024pitching.csv") == 2024


def test_pythagorean_forms(spark):
    df = spark.createDataFrame([(5.0, 4.0), (0.0, 0.0)], "rs double, ra double")
    plain = [round(r[0], 6) for r in df.select(C.pythagorean("rs", "ra")).collect()]
    guarded = [round(r[0], 6) for r in df.select(C.pythagorean_guarded("rs", "ra")).collect()]
    assert plain == [0.600693, 0.0]
    assert guarded == [0.600693, 0.5]


def test_finite_or_zero(spark):
    df = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,), (2.5,)], "x double")
    assert [r[0] for r in df.select(C.finite_or_zero("x")).collect()] == [0.0, 0.0, 0.0, 2.5]


def test_uniform_draw_is_reproducible_and_in_range(spark):
    df = spark.range(1000).select(C.uniform_draw(F.lit(42), F.col("id")).alias("u"))
    vals = [r[0] for r in df.collect()]
    assert vals == [r[0] for r in df.collect()]
    assert all(0.0 <= v < 1.0 for v in vals)
    assert 0.45 < sum(vals) / len(vals) < 0.55
