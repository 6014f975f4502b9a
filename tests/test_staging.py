from comparison import assert_same_rows

from tidewater.plans import staging_jobs as sj


def test_stage_trips_matches_sql(spark, sf01):
    df = sj.stage_trips_job(spark, sf01)
    assert df.columns[-1] == "row_number"
    assert_same_rows(df, sf01, sj.STAGED_TRIPS_SQL)


def test_stage_trips_on_odd_rows(spark, odd):
    assert_same_rows(sj.stage_trips_job(spark, odd), odd, sj.STAGED_TRIPS_SQL)


def test_daily_report_matches_sql(spark, sf01):
    assert_same_rows(sj.daily_trip_report_job(spark, sf01), sf01, sj.DAILY_TRIP_REPORT_SQL)


def test_filter_dedup_rank_enrich(spark, odd):
    assert_same_rows(sj.filter_stageable_trips_job(spark, odd), odd, sj.FILTER_STAGEABLE_TRIPS_SQL)
    assert_same_rows(sj.dedup_latest_trips_job(spark, odd), odd, sj.DEDUP_LATEST_TRIPS_SQL)
    assert_same_rows(sj.rank_trip_versions_job(spark, odd), odd, sj.RANK_TRIP_VERSIONS_SQL)
    assert_same_rows(sj.enrich_payment_names_job(spark, odd), odd, sj.ENRICH_PAYMENT_NAMES_SQL)


def test_staging_rejects_complete_the_input(spark, odd):
    rejects = sj.staging_rejects_job(spark, odd)
    assert_same_rows(rejects, odd, sj.STAGING_REJECTS_SQL)
    staged = sj.stage_trips_job(spark, odd).count()
    raw = spark.read.parquet(f"{odd}/ingested_trips.parquet").count()
    assert staged + rejects.count() == raw
