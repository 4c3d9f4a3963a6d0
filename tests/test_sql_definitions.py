"""Every job with an SQL definition matches DuckDB on the small tables and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from blotter.operators import (
    breakdowns_sql,
    cleaning_sql,
    clustering_sql,
    deliveries_sql,
    districts_sql,
    grid_sql,
    reports_sql,
    selections_sql,
    weekly_sql,
)
from blotter.plans import jobs

from .helpers import assert_same, duck

CASES = {
    "read_incident_csv": (jobs.read_incident_csv, cleaning_sql.READ_INCIDENT_CSV_SQL),
    "clean_incidents": (jobs.clean_incidents, cleaning_sql.CLEAN_INCIDENTS_SQL),
    "rejected_reports": (jobs.rejected_reports, cleaning_sql.REJECTED_REPORTS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, cleaning_sql.CLEANING_AUDIT_SQL),
    "duplicate_reports": (jobs.duplicate_reports, cleaning_sql.DUPLICATE_REPORTS_SQL),
    "weekly_anomaly_report": (jobs.weekly_anomaly_report, weekly_sql.WEEKLY_ANOMALY_REPORT_SQL),
    "district_weekly_anomalies": (jobs.district_weekly_anomalies, weekly_sql.DISTRICT_WEEKLY_ANOMALIES_SQL),
    "category_weekly_anomalies": (jobs.category_weekly_anomalies, weekly_sql.CATEGORY_WEEKLY_ANOMALIES_SQL),
    "weekly_spike_table": (jobs.weekly_spike_table, weekly_sql.WEEKLY_SPIKE_TABLE_SQL),
    "worst_spike_week": (jobs.worst_spike_week, weekly_sql.WORST_SPIKE_WEEK_SQL),
    "spikes_by_direction": (jobs.spikes_by_direction, weekly_sql.SPIKES_BY_DIRECTION_SQL),
    "weekly_summary": (jobs.weekly_summary, weekly_sql.WEEKLY_SUMMARY_SQL),
    "weekly_change_direction": (jobs.weekly_change_direction, weekly_sql.WEEKLY_CHANGE_DIRECTION_SQL),
    "iso_week_labels": (jobs.iso_week_labels, weekly_sql.ISO_WEEK_LABELS_SQL),
    "export_weekly_csv": (jobs.export_weekly_csv, weekly_sql.EXPORT_WEEKLY_CSV_SQL),
    "district_ranking_report": (jobs.district_ranking_report, districts_sql.DISTRICT_RANKING_REPORT_SQL),
    "district_rank_average": (jobs.district_rank_average, districts_sql.DISTRICT_RANK_AVERAGE_SQL),
    "top_districts": (jobs.top_districts, districts_sql.TOP_DISTRICTS_SQL),
    "yearly_district_reports": (jobs.yearly_district_reports, districts_sql.YEARLY_DISTRICT_REPORTS_SQL),
    "export_district_csv": (jobs.export_district_csv, districts_sql.EXPORT_DISTRICT_CSV_SQL),
    "district_category_counts": (jobs.district_category_counts, districts_sql.DISTRICT_CATEGORY_COUNTS_SQL),
    "dominant_categories": (jobs.dominant_categories, districts_sql.DOMINANT_CATEGORIES_SQL),
    "web_categories": (jobs.web_categories, districts_sql.WEB_CATEGORIES_SQL),
    "crime_web_nodes": (jobs.crime_web_nodes, districts_sql.CRIME_WEB_NODES_SQL),
    "crime_web_edges": (jobs.crime_web_edges, districts_sql.CRIME_WEB_EDGES_SQL),
    "filter_domains": (jobs.filter_domains, breakdowns_sql.FILTER_DOMAINS_SQL),
    "dataset_profile": (jobs.dataset_profile, breakdowns_sql.DATASET_PROFILE_SQL),
    "top_categories": (jobs.top_categories, breakdowns_sql.TOP_CATEGORIES_SQL),
    "category_shares": (jobs.category_shares, breakdowns_sql.CATEGORY_SHARES_SQL),
    "weekday_counts": (jobs.weekday_counts, breakdowns_sql.WEEKDAY_COUNTS_SQL),
    "day_hour_matrix": (jobs.day_hour_matrix, breakdowns_sql.DAY_HOUR_MATRIX_SQL),
    "year_category_counts": (jobs.year_category_counts, breakdowns_sql.YEAR_CATEGORY_COUNTS_SQL),
    "yearly_top_trend": (jobs.yearly_top_trend, breakdowns_sql.YEARLY_TOP_TREND_SQL),
    "peak_values": (jobs.peak_values, breakdowns_sql.PEAK_VALUES_SQL),
    "short_labels": (jobs.short_labels, breakdowns_sql.SHORT_LABELS_SQL),
    "incident_preview": (jobs.incident_preview, breakdowns_sql.INCIDENT_PREVIEW_SQL),
    "grid_points": (jobs.grid_points, cleaning_sql.GRID_POINTS_SQL),
    "grid_cell_risk_panel": (jobs.grid_cell_risk_panel, grid_sql.GRID_CELL_RISK_PANEL_SQL),
    "top_risk_cells": (jobs.top_risk_cells, grid_sql.TOP_RISK_CELLS_SQL),
    "cell_spike_total": (jobs.cell_spike_total, grid_sql.CELL_SPIKE_TOTAL_SQL),
    "standardize_coords": (jobs.standardize_coords, clustering_sql.STANDARDIZE_COORDS_SQL),
    "kpi_summary": (jobs.kpi_summary, reports_sql.KPI_SUMMARY_SQL),
    "insight_summary": (jobs.insight_summary, reports_sql.INSIGHT_SUMMARY_SQL),
    "recommendations": (jobs.recommendations, reports_sql.RECOMMENDATIONS_SQL),
    "selection_kpi_summaries": (jobs.selection_kpi_summaries, selections_sql.SELECTION_KPI_SUMMARIES_SQL),
    "selection_weekly_reports": (jobs.selection_weekly_reports, selections_sql.SELECTION_WEEKLY_REPORTS_SQL),
    "selection_district_reports": (jobs.selection_district_reports, selections_sql.SELECTION_DISTRICT_REPORTS_SQL),
    "selection_top_categories": (jobs.selection_top_categories, selections_sql.SELECTION_TOP_CATEGORIES_SQL),
    "selection_recommendations": (jobs.selection_recommendations, selections_sql.SELECTION_RECOMMENDATIONS_SQL),
    "ingest_report_deliveries": (jobs.ingest_report_deliveries, deliveries_sql.INGEST_REPORT_DELIVERIES_SQL),
    "delivery_audit": (jobs.delivery_audit, deliveries_sql.DELIVERY_AUDIT_SQL),
    "weekly_count_revisions": (jobs.weekly_count_revisions, deliveries_sql.WEEKLY_COUNT_REVISIONS_SQL),
    "streaming_weekly_counts": (jobs.streaming_weekly_counts, deliveries_sql.STREAMING_WEEKLY_COUNTS_SQL),
    "streaming_weekly_report": (jobs.streaming_weekly_report, deliveries_sql.STREAMING_WEEKLY_REPORT_SQL),
    "streaming_cell_risk": (jobs.streaming_cell_risk, deliveries_sql.STREAMING_CELL_RISK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), sql, duck(small_dir))


ODD = ("clean_incidents", "rejected_reports", "cleaning_audit", "duplicate_reports",
       "weekly_anomaly_report", "district_ranking_report", "day_hour_matrix", "peak_values",
       "grid_cell_risk_panel", "selection_kpi_summaries", "delivery_audit", "filter_domains",
       "crime_web_edges", "insight_summary")


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, duck(folder))
