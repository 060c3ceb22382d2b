"""Steps that keep bad deliveries and requests out."""

import pytest

from diamondcast.operators import quality


def test_an_unreadable_date_stops_the_load(spark):
    schema = "date string, source_file string"
    good = spark.createDataFrame([("20240401", "AAA/2024pitching.csv"), (None, "AAA/2024pitching.csv")], schema)
    bad = spark.createDataFrame([("April 1", "AAA/2024teamstats.csv")], schema)
    assert quality.check_dates(quality.date_format_audit(good, good)).count() == 2
    with pytest.raises(ValueError, match="2024teamstats"):
        quality.check_dates(quality.date_format_audit(bad, good))


def test_requests_with_problems_are_stored_apart(spark, tmp_path):
    requests = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "request_id long, home_team string")
    problems = spark.createDataFrame([(2, "same_team"), (2, "unknown_model")], "request_id long, problem string")
    quality.store_requests(requests, problems, str(tmp_path / "out"))
    stored = {k: [r[0] for r in spark.read.parquet(str(tmp_path / "out" / k)).sort("request_id").collect()]
              for k in ("valid", "quarantined")}
    assert stored == {"valid": [1, 3], "quarantined": [2]}
