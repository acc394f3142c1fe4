"""Wall-clock results do not depend on the session time zone."""

import pytest

from logmeter.plans import queries


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


@pytest.mark.parametrize("name", ["usage_timeline", "price_list", "log_file_order", "recent_ip_usage",
                                  "period_buckets"])
def test_same_result_in_any_session_zone(spark, small_dir, name):
    run = getattr(queries, name)
    utc = _rows(run(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _rows(run(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
