"""Layer summaries and audits agree with direct counts."""

from __future__ import annotations

from faregrid import jobs, schemas
from faregrid.sources import deliveries


def test_table_summary_counts(spark, sf0001):
    rows = {r.table_name: r for r in jobs.table_summary(spark, sf0001).collect()}
    bronze_n = deliveries.conformed(spark, sf0001).count()
    assert rows["bronze"].row_count == bronze_n and rows["bronze"].source_files == 4
    assert rows["bronze"].column_count == 22 and rows["silver"].column_count == 28
    assert rows["silver"].row_count == jobs.silver_rows(spark, sf0001).count()
    assert rows["daily_revenue"].source_files is None


def test_silver_audit_and_bronze_audit(spark, sf0001):
    audit = {r.metric: r.value for r in jobs.silver_audit(spark, sf0001).collect()}
    strict = jobs.strict_funnel(spark, sf0001).first()
    assert audit["silver_columns"] == 28 and audit["partitions"] >= 1
    assert audit["after_rules"] == strict.after_rules and audit["bronze_total"] == strict.bronze_total
    checks = {(r.check, r.column_name): r.value for r in jobs.bronze_audit(spark, sf0001).collect()}
    bronze = deliveries.conformed(spark, sf0001)
    total = bronze.count()
    assert checks[("rows", "*")] == total
    assert checks[("rows", "*")] - checks[("distinct_rows", "*")] == checks[("duplicates", "*")]
    assert checks[("null_count", "pulocationid")] == bronze.filter("pulocationid IS NULL").count()
    assert len([k for k in checks if k[0] == "null_count"]) == len(schemas.BRONZE)


def test_reports_bundle(spark, sf0001):
    reports = {r.report for r in jobs.gold_sanity_reports(spark, sf0001).collect()}
    assert reports == {"borough_revenue", "peak_hours", "top_zones", "payment_split"}
