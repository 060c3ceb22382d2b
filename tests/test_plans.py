"""Plan shape: no Python evaluation, pushed-down scans, bounded windows."""

from diamondcast import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_stays_in_the_jvm(spark, small_dir):
    p = plan(jobs.model_feature_table(spark, small_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_pitcher_window_is_split_by_day(spark, small_dir):
    p = plan(jobs.starter_form(spark, small_dir))
    assert "hashpartitioning(id" in p and "_day" in p


def test_starter_filter_reaches_the_scan(spark, small_dir):
    p = plan(jobs.starter_form(spark, small_dir))
    assert "EqualTo(p_seq,1)" in p


def test_summary_reads_only_needed_columns(spark, small_dir):
    p = plan(jobs.team_season_summary(spark, small_dir))
    assert "comment" not in p.split("ReadSchema")[1].split("\n")[0]


def test_downstream_jobs_read_the_stored_matchups(spark, small_dir):
    first = jobs.stored_matchups(spark, small_dir)
    again = jobs.model_feature_table(spark, small_dir)
    p = plan(again)
    assert "Window" not in p and "matchups-" in p
    assert again.count() == first.count()


def test_games_pair_in_one_shuffle(spark, small_dir):
    p = plan(jobs.matchup_pairs(spark, small_dir))
    assert p.count("FileScan") == 1 and p.count("Exchange hashpartitioning") == 1 and "Join" not in p
