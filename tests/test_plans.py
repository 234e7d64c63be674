"""Physical plan checks: every query stays in the JVM, never forms a cartesian product, and
reads only the columns and rows it needs."""

import pytest

from lakemill.plans import delays, events, indicators, metrics, passengers, survey, text, trips

LAZY_QUERIES = [
    trips.clean_trips, trips.weekend_trips, trips.trip_distance_buckets, trips.hourly_trip_totals,
    trips.trip_endpoint_distance, trips.trip_duration_speed, trips.congestion_peak_hours, trips.fare_quartiles,
    trips.fare_anomalies, trips.zone_fare_medians_approx, trips.two_leg_zone_flows,
    trips.peak_trips_in_progress, trips.daily_revenue_trend,
    passengers.passenger_age_bands, passengers.survival_by_age_band, passengers.survival_by_class,
    passengers.survival_by_sex, passengers.survival_by_family_size, passengers.passenger_rule_outcomes,
    passengers.passenger_row_outcomes,
    survey.respondent_lookup_join, survey.respondent_broadcast_lookup, survey.country_name_length_join,
    survey.country_name_lengths, survey.respondents_per_country, survey.mean_pay_by_country,
    survey.top_country_by_mean_pay, survey.respondent_ids_by_country, survey.respondent_ids_joined,
    survey.count_high_earners, survey.first_respondents, survey.replicate_countries,
    delays.delay_profile, delays.top_carriers_by_mean_delay, delays.top_airports_by_cancellations,
    delays.delay_cause_ranking, delays.main_delay_cause, indicators.clean_numeric_cells, indicators.country_year_panel, indicators.indicator_conflicts,
    metrics.service_metrics_5min, metrics.error_rate_alarm, metrics.alarm_episodes, events.user_sessions, delays.carrier_delay_trend, metrics.sum_results_from_logs,
    metrics.duration_percentiles_approx, events.enrich_delivery_records, events.daily_distinct_users_approx,
    text.word_frequencies, text.top_words, text.mean_word_length, text.word_length_histogram,
    text.split_sentences, text.keyword_sentences, text.word_cooccurrence, text.assemble_books,
    text.book_chapters, text.chapter_word_stats, text.chapter_stopword_ratio, text.chapter_sentiment,
    text.chapter_sentence_stats,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_trip_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(trips.hourly_trip_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(trip_distance), GreaterThanOrEqual(trip_distance,0.0)]" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp,trip_distance:double,fare_amount:double>" in plan


def test_indicator_code_filter_reaches_the_scan(spark, sf001):
    wide = spark.read.parquet(f"{sf001}/indicators.parquet")
    plan = _plan(indicators.indicator_series_frame(wide))
    assert "PushedFilters: [In(indicator_code" in plan


def test_zone_join_is_broadcast(spark, sf001):
    plan = _plan(trips.trip_endpoint_distance(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
