"""Jobs: each function takes a session and the folder holding the extract.

These are the entry points a scheduler runs.  Each reads the tables it needs
(the stored clean table for analyses, the raw extract for cleaning and the
grid job) and returns the result as a DataFrame; jobs whose purpose is to
write files write them below the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import (
    breakdowns,
    cleaning,
    clustering,
    deliveries,
    districts,
    forecast,
    grid,
    repairs,
    reports,
    sampling,
    selections,
    timeline,
    weekly,
    web,
)
from blotter.plans import deliveries as deliveries_plan
from blotter.plans import composite, hotspots, tables
from blotter.sources import exports
from blotter.sources.incidents import RAW_HEADERS, read_incident_csv as _read_csv, write_incident_csv
from blotter.storage import run_folder


# Cleaning -----------------------------------------------------------------

def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The clean incident table, stored partitioned by year and read back."""
    return tables.clean_incidents(spark, folder)


def read_incident_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extract as the records system's headed CSV files, then read them."""
    target = run_folder(spark, "incident_csv")
    write_incident_csv(tables.raw_reports(spark, folder).select(*RAW_HEADERS), target)
    return _read_csv(spark, target)


def rejected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined rows stored beside the clean table, with their reasons."""
    return tables.rejected(spark, folder)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each cleaning step, from the stored counted rows."""
    return cleaning.audit_from_triage(tables.triaged(spark, folder))


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of repeated raw rows with their number of copies."""
    triaged = tables.triaged(spark, folder)
    return triaged.where(F.col("copies") >= 2).select(*cleaning.RAW_COLUMNS, "copies")


def repaired_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected incidents recovered by the place or district of their address."""
    return repairs.repaired_reports(tables.rejected(spark, folder), tables.clean_incidents(spark, folder))


# Weekly anomalies ---------------------------------------------------------

def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_anomaly_report(tables.clean_incidents(spark, folder))


def weekly_anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts with change, z-score, spike flags and rolling mean."""
    return _weekly(spark, folder)


def district_weekly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly anomaly series of every district, each scored on its own."""
    return weekly.weekly_anomaly_report(tables.clean_incidents(spark, folder), by=["pddistrict"])


def district_hotspot_trend(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    """Each district's weeks far above its own level, with the length of their streak."""
    return weekly.high_streaks(district_weekly_anomalies(spark, folder), threshold)


def category_weekly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly anomaly series of every category, each scored on its own."""
    clean = tables.clean_incidents(spark, folder).where(F.col("category").isNotNull())
    return weekly.weekly_anomaly_report(clean, by=["category"])


def weekly_spike_table(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous weeks, most extreme first."""
    return weekly.weekly_spike_table(_weekly(spark, folder))


def worst_spike_week(spark: SparkSession, folder: str) -> DataFrame:
    """The HIGH week with the largest rise over its previous week."""
    return weekly.worst_spike_week(_weekly(spark, folder))


def spikes_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """The HIGH weeks of the weekly anomaly table."""
    return weekly.spikes_by_direction(_weekly(spark, folder), "HIGH")


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the weekly series."""
    return weekly.weekly_summary(_weekly(spark, folder))


def weekly_change_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Each week marked rising or not."""
    return weekly.weekly_change_direction(_weekly(spark, folder))


def iso_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed week with its ISO week label."""
    return weekly.iso_week_labels(tables.clean_incidents(spark, folder))


def export_weekly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly table as one headed CSV in week order; return it read back."""
    target = run_folder(spark, "weekly_csv")
    exports.export_weekly_csv(_weekly(spark, folder), target)
    return exports.read_weekly_csv(spark, target)


# Districts ----------------------------------------------------------------

def _districts(spark: SparkSession, folder: str) -> DataFrame:
    return districts.district_ranking_report(tables.clean_incidents(spark, folder))


def district_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Districts ranked by volume with everything a map needs."""
    return _districts(spark, folder)


def district_rank_average(spark: SparkSession, folder: str) -> DataFrame:
    """District ranks with ties sharing their average position."""
    return districts.district_rank_average(tables.clean_incidents(spark, folder))


def top_districts(spark: SparkSession, folder: str) -> DataFrame:
    """The five leading districts."""
    return districts.top_districts(_districts(spark, folder), 5)


def yearly_district_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Districts ranked within each calendar year."""
    return districts.yearly_district_reports(tables.clean_incidents(spark, folder))


def export_district_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the district ranking as one headed CSV in rank order; return it read back."""
    target = run_folder(spark, "district_csv")
    exports.export_district_csv(_districts(spark, folder), target)
    return exports.read_district_csv(spark, target)


def district_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's expected incidents in the coming week, with a year of checked forecasts."""
    return forecast.district_week_forecast(tables.clean_incidents(spark, folder))


def district_arrest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Arrests per district against what its mix of categories lets expect."""
    return districts.district_arrest_rates(tables.clean_incidents(spark, folder))


# Crime web ----------------------------------------------------------------

def _dominant(spark: SparkSession, folder: str) -> DataFrame:
    return web.dominant_categories(web.district_category_counts(tables.clean_incidents(spark, folder)))


def district_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per district and category."""
    return web.district_category_counts(tables.clean_incidents(spark, folder))


def dominant_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's most frequent category."""
    return _dominant(spark, folder)


def web_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The five categories dominating the most districts."""
    return web.web_categories(_dominant(spark, folder), 5)


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    dominant = _dominant(spark, folder)
    return web.crime_web_nodes(dominant, web.web_categories(dominant, 5), _districts(spark, folder))


def crime_web_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Districts dominated by a web category, with centroids."""
    return _nodes(spark, folder)


def crime_web_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of districts sharing a dominant web category."""
    return web.crime_web_edges(_nodes(spark, folder))


# Breakdowns ---------------------------------------------------------------

def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted values a user can filter on."""
    return breakdowns.filter_domains(tables.clean_incidents(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the clean table."""
    return breakdowns.dataset_profile(tables.clean_incidents(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent categories."""
    return breakdowns.top_categories(tables.clean_incidents(spark, folder), 10)


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The five leading categories with their share of all incidents."""
    return breakdowns.category_shares(tables.clean_incidents(spark, folder), 5)


def weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per weekday, Monday to Sunday."""
    return breakdowns.weekday_counts(tables.clean_incidents(spark, folder))


def day_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents by weekday and hour."""
    return breakdowns.day_hour_matrix(tables.clean_incidents(spark, folder))


def year_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per year and category."""
    return breakdowns.year_category_counts(tables.clean_incidents(spark, folder))


def yearly_top_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts of the five leading categories."""
    return breakdowns.yearly_top_trend(tables.clean_incidents(spark, folder), 5)


def peak_values(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent hour, weekday and category."""
    return breakdowns.peak_values(tables.clean_incidents(spark, folder))


def short_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Headline and legend labels of each category."""
    return breakdowns.short_labels(tables.clean_incidents(spark, folder))


def incident_preview(spark: SparkSession, folder: str, years=(), categories=(), districts=()) -> DataFrame:
    """The first 500 clean incidents of a selection, for display; an empty list does not restrict."""
    chosen = cleaning.filter_incidents(tables.clean_incidents(spark, folder), years, categories, districts)
    return breakdowns.incident_preview(chosen, 500)


# Grid ---------------------------------------------------------------------

def grid_points(spark: SparkSession, folder: str) -> DataFrame:
    """The uncleaned extract as time, type, longitude and latitude."""
    return grid.grid_points(tables.raw_reports(spark, folder))


def incidents_in_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the uncleaned extract numbered from the earliest."""
    target = run_folder(spark, "time_ranges")
    timeline.time_ranges(grid_points(spark, folder)).write.parquet(target)
    return timeline.number_in_time_order(spark.read.parquet(target))


def grid_cell_risk_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts, growth, spike flag and risk per grid cell."""
    return grid.cell_risk(tables.cell_counts(spark, folder))


def top_risk_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 highest-risk spiking cell-weeks."""
    return grid.top_risk_cells(grid.cell_risk(tables.cell_counts(spark, folder)), 1000)


def cell_spike_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, cell-weeks and spiking cell-weeks."""
    return grid.cell_spike_total(grid.cell_risk(tables.cell_counts(spark, folder)))


# Exports ------------------------------------------------------------------

def export_incidents_csv(spark: SparkSession, folder: str, years=(), categories=(), districts=(),
                         target: str | None = None) -> DataFrame:
    """Write the clean incidents of a selection as headed CSV files; return them read back.

    An empty list does not restrict.  ``target`` may be the folder of earlier
    exports, which this one replaces for readers; by default the files go to a new
    folder below the checkpoint folder.
    """
    target = target or run_folder(spark, "incidents_csv")
    chosen = cleaning.filter_incidents(tables.clean_incidents(spark, folder), years, categories, districts)
    exports.export_incidents_csv(chosen, exports.new_version(target))
    return exports.read_incidents_csv(spark, exports.current_version(spark, target))


def selection_incident_exports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the incidents of every saved selection to a CSV folder of its own; return them all read back.

    ``target`` works as in :func:`export_incidents_csv`.
    """
    target = target or run_folder(spark, "selections_csv")
    clean, saved = _selection_inputs(spark, folder)
    exports.export_selections_csv(selections.selection_incidents(clean, saved), saved, exports.new_version(target))
    return exports.read_selections_csv(spark, exports.current_version(spark, target))


# Sampling -----------------------------------------------------------------

def sample_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """An exact, repeatable sample of 40,000 clean incidents (seed 42)."""
    return sampling.exact_sample(tables.clean_incidents(spark, folder), 40_000, 42)


def heat_points(spark: SparkSession, folder: str) -> DataFrame:
    """20,000 sampled incident points (seed 1) for a density layer, as y and x."""
    return sampling.exact_sample(tables.clean_incidents(spark, folder), 20_000, 1).select("y", "x")


# Hotspot clustering -------------------------------------------------------

def standardize_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Means and population deviations of the clean incidents' coordinates."""
    return clustering.standardize_coords(tables.clean_incidents(spark, folder))


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    fit = hotspots.hotspot_fit(spark, folder, k=8, restarts=10, seed=42)
    return clustering.assign_clusters(hotspots.fit_points(spark, folder), fit)


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean incident location labelled with its hotspot (k = 8)."""
    return _labelled(spark, folder)


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot centres in longitude and latitude, with sizes."""
    return clustering.cluster_centroids(_labelled(spark, folder)).select(
        "cluster", "longitude", "latitude", "size")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points per hotspot."""
    return clustering.cluster_sizes(_labelled(spark, folder))


def largest_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """The biggest hotspot and its size."""
    return clustering.largest_cluster(clustering.cluster_sizes(_labelled(spark, folder)))


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Best inertia for each k from 2 to 15 (5 restarts each)."""
    return hotspots.elbow(spark, folder, tuple(range(2, 16)), 5, 42)


def sampled_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspots fitted on an exact sample of 40,000 incidents, labelling the sample."""
    fit = hotspots.hotspot_fit(spark, folder, k=8, restarts=10, seed=42, sample_n=40_000)
    return clustering.assign_clusters(hotspots.fit_points(spark, folder, 42, 40_000), fit)


def cluster_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """8,000 sampled labelled points (seed 7) for drawing the cluster map."""
    # Whole incidents are sampled, so a busy address keeps its share of the points.
    sample = sampling.exact_sample(tables.clean_incidents(spark, folder), 8_000, 7).select("x", "y")
    return clustering.assign_clusters(sample, hotspots.hotspot_fit(spark, folder, k=8, restarts=10, seed=42))


def cluster_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The five leading categories of each hotspot (k = 8) and their share of it."""
    incidents = tables.clean_incidents(spark, folder).select("x", "y", "category")
    fit = hotspots.hotspot_fit(spark, folder, k=8, restarts=10, seed=42)
    return clustering.cluster_category_mix(clustering.assign_clusters(incidents, fit), 5)


def quarterly_zone_review(spark: SparkSession, folder: str) -> DataFrame:
    """How the load, share and centre of each hotspot (k = 8) shift from quarter to quarter."""
    incidents = tables.clean_incidents(spark, folder).select("dates", "x", "y")
    fit = hotspots.hotspot_fit(spark, folder, k=8, restarts=10, seed=42)
    return clustering.quarterly_zone_review(clustering.assign_clusters(incidents, fit), len(fit.centres.get((), ())))


# Reports ------------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline row at threshold 2.0."""
    return reports.kpi_summary(tables.clean_incidents(spark, folder), 2.0)


def insight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of explained findings at threshold 2.0, without clusters."""
    return reports.insight_summary(tables.clean_incidents(spark, folder), 2.0)


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The deploy, monitor and focus rows at threshold 2.0."""
    return reports.recommendations(tables.clean_incidents(spark, folder), 2.0)


# Saved selections ---------------------------------------------------------

def _selection_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.clean_incidents(spark, folder), tables.selections(spark, folder)


def selection_kpi_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The headline row of every saved selection."""
    return selections.selection_kpi_summaries(*_selection_inputs(spark, folder))


def selection_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly anomaly table of every saved selection."""
    return selections.selection_weekly_reports(*_selection_inputs(spark, folder))


def selection_district_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The district ranking of every saved selection."""
    return selections.selection_district_reports(*_selection_inputs(spark, folder))


def selection_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The top categories of every saved selection."""
    return selections.selection_top_categories(*_selection_inputs(spark, folder))


def selection_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The action rows of every saved selection."""
    return selections.selection_recommendations(*_selection_inputs(spark, folder))


def selection_hotspot_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot centres and sizes of every saved selection, each with its own k."""
    return selections.selection_hotspot_centroids(*_selection_inputs(spark, folder))


def selection_incident_previews(spark: SparkSession, folder: str) -> DataFrame:
    """The first 500 incidents of every saved selection, with the number of all."""
    return selections.selection_incident_previews(*_selection_inputs(spark, folder), 500)


# Deliveries ---------------------------------------------------------------

def ingest_report_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table after streaming every delivery file into it, with arrival times."""
    return deliveries_plan.merged_store(spark, folder).incidents()


def streaming_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts kept current by the delivery stream."""
    return deliveries_plan.merged_store(spark, folder).weekly_counts().select("week_start", "crime_count")


def streaming_weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly anomaly table kept current by the delivery stream."""
    return deliveries_plan.merged_store(spark, folder).weekly_report()


def streaming_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks that rose above the spike threshold, each with the delivery that first raised it."""
    return deliveries_plan.merged_store(spark, folder).alerts()


def streaming_cell_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The grid-cell risk panel over the extract and every delivered row."""
    return deliveries_plan.merged_store(spark, folder).cell_risk_panel()


def streaming_selection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """New incidents that match a saved selection, stored as their deliveries arrive."""
    return deliveries_plan.merged_store(spark, folder, "alerting-store", alerting=True).selection_matches()


def withdraw_deliveries(spark: SparkSession, folder: str, start=datetime.datetime(2023, 4, 1), end=datetime.datetime(2023, 5, 1),
                        store: str = "store-without-withdrawn") -> DataFrame:
    """The clean table once the deliveries received from ``start`` to before ``end`` are taken out of ``store``.

    By default that is a store of its own, so that the other reports keep every delivery.
    """
    merged = deliveries_plan.merged_store(spark, folder, store)
    merged.withdraw(start, end)
    return merged.incidents()


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: new, re-sent, late, future and rejected rows."""
    return deliveries.delivery_audit(tables.triaged(spark, folder), tables.raw_updates(spark, folder))


def delivery_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The late rows of each delivery file, with the week they revise and how late they came."""
    return deliveries.delivery_late_rows(tables.triaged(spark, folder), tables.raw_updates(spark, folder))


def weekly_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How much the delivery files changed each week's count."""
    clean = tables.clean_incidents(spark, folder)
    final = deliveries.ingested_incidents(tables.triaged(spark, folder), clean, tables.raw_updates(spark, folder))
    return deliveries.weekly_count_revisions(clean, final)


# Composite runs -----------------------------------------------------------

def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel for the latest saved selection; returns the panel manifest."""
    return composite.dashboard_refresh(spark, folder)


def notebook_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The batch analysis run; returns the manifest of what it wrote."""
    return composite.notebook_batch_run(spark, folder)
