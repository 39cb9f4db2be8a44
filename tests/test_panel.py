from smogcast.plans import panel
from tests.oracle import assert_matches, duck


def test_ingest_matches_sql(spark, sf01):
    assert_matches(panel.ingest_observations(spark, sf01), duck(panel.OBSERVATION_PANEL_SQL, sf01), ["station_id", "ts"])


def test_ingest_odd(spark, odd):
    assert_matches(panel.ingest_observations(spark, odd), duck(panel.OBSERVATION_PANEL_SQL, odd), ["station_id", "ts"])


def test_coverage(spark, sf01):
    assert_matches(panel.coverage_report(spark, sf01), duck(panel.COVERAGE_REPORT_SQL, sf01), None)


def test_missing_stations(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches(panel.missing_stations(spark, d), duck(panel.MISSING_STATIONS_SQL, d), ["station_id", "missing"])


def test_feed_duplicates(spark, sf01, odd):
    for d in (sf01, odd):
        assert_matches(panel.feed_duplicate_report(spark, d), duck(panel.FEED_DUPLICATE_REPORT_SQL, d), ["feed"])


def test_catalogue(spark, sf01):
    assert_matches(panel.location_catalogue(spark, sf01), duck(panel.LOCATION_CATALOGUE_SQL, sf01), None)


def test_backfill(spark, sf01):
    df = panel.backfill_plan(spark, sf01)
    assert_matches(df, duck(panel.BACKFILL_PLAN_SQL, sf01), ["station_id", "year"])
