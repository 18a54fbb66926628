"""Each job with a DuckDB statement of its result gives the same rows on the test tables."""

from __future__ import annotations

import pytest
from compare import assert_same

from faregrid import jobs
from faregrid.operators import analytics, deliveries, demand, feeds, gold, quality, sketches

CASES = {
    "daily_revenue": gold.DAILY_REVENUE_SQL,
    "hourly_demand": gold.HOURLY_DEMAND_SQL,
    "zone_performance": gold.ZONE_PERFORMANCE_SQL,
    "payment_analysis": gold.PAYMENT_ANALYSIS_SQL,
    "borough_month_totals": gold.BOROUGH_MONTH_TOTALS_SQL,
    "borough_revenue": gold.BOROUGH_REVENUE_SQL,
    "peak_hours": gold.PEAK_HOURS_SQL,
    "top_zones": gold.TOP_ZONES_SQL,
    "payment_split": gold.PAYMENT_SPLIT_SQL,
    "conformed_trips": quality.CONFORMED_TRIPS_SQL,
    "trips_with_location": quality.TRIPS_WITH_LOCATION_SQL,
    "valid_trips": quality.VALID_TRIPS_SQL,
    "rejected_trips": quality.REJECTED_TRIPS_SQL,
    "zone_dimension": quality.ZONE_DIMENSION_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "numeric_summary": quality.NUMERIC_SUMMARY_SQL,
    "rows_per_month": quality.ROWS_PER_MONTH_SQL,
    "attribute_nulls_by_month": quality.ATTRIBUTE_NULLS_BY_MONTH_SQL,
    "key_nulls_by_month": quality.KEY_NULLS_BY_MONTH_SQL,
    "silver_drift_diagnostic": quality.SILVER_DRIFT_DIAGNOSTIC_SQL,
    "cleaning_funnel": quality.CLEANING_FUNNEL_SQL,
    "strict_funnel": quality.STRICT_FUNNEL_SQL,
    "out_of_period_trips": quality.OUT_OF_PERIOD_TRIPS_SQL,
    "delivery_month_matrix": quality.DELIVERY_MONTH_MATRIX_SQL,
    "unmatched_location_ids": quality.UNMATCHED_LOCATION_IDS_SQL,
    "zone_pair_flows": analytics.ZONE_PAIR_FLOWS_SQL,
    "vendor_monthly_summary": analytics.VENDOR_MONTHLY_SUMMARY_SQL,
    "fee_breakdown_monthly": analytics.FEE_BREAKDOWN_MONTHLY_SQL,
    "tip_rate_by_borough_hour": analytics.TIP_RATE_BY_BOROUGH_HOUR_SQL,
    "refund_summary": analytics.REFUND_SUMMARY_SQL,
    "implausible_speed_trips": analytics.IMPLAUSIBLE_SPEED_TRIPS_SQL,
    "cross_delivery_duplicates": deliveries.CROSS_DELIVERY_DUPLICATES_SQL,
    "silver_exact_dedup": deliveries.SILVER_EXACT_DEDUP_SQL,
    "frequent_pickup_zones": sketches.FREQUENT_PICKUP_ZONES_SQL,
    "fare_anomalies": sketches.FARE_ANOMALIES_SQL,
    "partition_listing": quality.PARTITION_LISTING_SQL,
    "bronze_quarantine_summary": quality.QUARANTINE_SUMMARY_SQL,
    "zone_revenue_share": analytics.ZONE_REVENUE_SHARE_SQL,
    "trips_in_progress": demand.TRIPS_IN_PROGRESS_SQL,
    "charge_gap_profile": feeds.CHARGE_GAP_PROFILE_SQL,
}

# Exact results compare to 12 digits; means of unrounded doubles to 9.
LOOSE = {"numeric_summary", "tip_rate_by_borough_hour", "delivery_month_matrix", "bronze_quarantine_summary",
         "zone_revenue_share"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name], digits=9 if name in LOOSE else 12)


@pytest.mark.parametrize("name", ["daily_revenue", "hourly_demand", "payment_analysis", "zone_pair_flows",
                                  "fare_anomalies", "silver_exact_dedup", "cleaning_funnel", "strict_funnel", "trips_in_progress",
                                  "charge_gap_profile"])
def test_sf001_tables(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name], digits=12)


def test_mart_order_is_stored_order(spark, sf001):
    got = jobs.daily_revenue(spark, sf001).collect()
    assert_same(jobs.daily_revenue(spark, sf001), sf001, gold.DAILY_REVENUE_SQL, digits=12, ordered=True)
    assert len(got) > 0
