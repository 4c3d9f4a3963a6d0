"""Multi-panel jobs: a dashboard refresh for one saved selection, and the batch analysis run.

Each panel is written as its own Parquet table (or CSV export) below a run
folder, and the job returns a manifest with one row per panel: its name, its
row count and where it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import (
    breakdowns,
    clustering,
    districts,
    reports,
    sampling,
    weekly,
    web,
)
from blotter.operators.cleaning import filter_incidents
from blotter.plans import hotspots, tables
from blotter.sources import exports
from blotter.storage import run_folder

MANIFEST_SCHEMA = "panel string, rows bigint, path string"


def _save(frame: DataFrame, path: str) -> int:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path).count()


def _manifest(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def latest_selection(selections: DataFrame) -> DataFrame:
    """The most recently saved selection (ties by id)."""
    return selections.orderBy(F.col("saved_at").desc(), F.col("selection_id").asc()).limit(1)


def dashboard_refresh(spark: SparkSession, folder: str, selection_id: int | None = None) -> DataFrame:
    """Recompute every dashboard panel for one saved selection (the latest by default)."""
    saved = tables.selections(spark, folder)
    chosen = (saved.where(F.col("selection_id") == selection_id) if selection_id is not None
              else latest_selection(saved)).collect()
    if not chosen:
        raise ValueError(f"no saved selection {selection_id}")
    sel = chosen[0]
    threshold = sel["threshold"] if sel["threshold"] is not None else weekly.DEFAULT_THRESHOLD
    clean = filter_incidents(tables.clean_incidents(spark, folder), sel["years"] or (),
                             sel["categories"] or (), sel["districts"] or ())
    out = run_folder(spark, f"dashboard_{sel['selection_id']}")
    report = weekly.weekly_anomaly_report(clean, threshold)
    ranking = districts.district_ranking_report(clean)
    dominant = web.dominant_categories(web.district_category_counts(clean))
    nodes = web.crime_web_nodes(dominant, web.web_categories(dominant, 5), ranking)
    points = clean.select("x", "y")
    fit = clustering.fit_kmeans(points, sel["clusters_k"], (), 10, 42)
    labelled = clustering.assign_clusters(points, fit)
    map_points = sampling.exact_sample(clean, 8_000, 7).select("x", "y")
    panels = {
        "headlines": reports.kpi_summary(clean, threshold),
        "weekly": report,
        "spikes": weekly.weekly_spike_table(report),
        "districts": ranking,
        "crime_web": web.crime_web_edges(nodes),
        "heat_points": sampling.exact_sample(clean, 20_000, 1).select("y", "x"),
        "top_categories": breakdowns.top_categories(clean, sel["top_n"]),
        "weekdays": breakdowns.weekday_counts(clean),
        "day_hour": breakdowns.day_hour_matrix(clean),
        "yearly_trend": breakdowns.yearly_top_trend(clean, 5),
        "clusters": clustering.cluster_centroids(labelled),
        "cluster_map": clustering.assign_clusters(map_points, fit),
        "insights": reports.insight_summary(
            clean, threshold, clustering.largest_cluster(clustering.cluster_sizes(labelled))),
        "recommendations": reports.recommendations(clean, threshold),
        "preview": breakdowns.incident_preview(clean, 500),
    }
    rows = [(name, _save(frame, f"{out}/{name}"), f"{out}/{name}") for name, frame in panels.items()]
    return _manifest(spark, rows)


def notebook_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, weekly anomalies, district ranking, elbow sweep and clustering, summary, two CSVs.

    Clustering and the elbow sweep use every clean incident, not a sample.
    """
    out = run_folder(spark, "batch_run")
    clean = tables.clean_incidents(spark, folder)
    report = weekly.weekly_anomaly_report(clean)
    ranking = districts.district_ranking_report(clean)
    points = clean.select("x", "y")
    elbow = hotspots.elbow(spark, folder, tuple(range(2, 16)), 5, 42)
    fit = hotspots.hotspot_fit(spark, folder, k=8, restarts=10, seed=42)
    labelled = clustering.assign_clusters(points, fit)
    largest = clustering.largest_cluster(clustering.cluster_sizes(labelled))
    rows = [("clean_incidents", clean.count(), "stored clean table")]
    for name, frame in {
        "weekly": report,
        "districts": ranking,
        "elbow": elbow,
        "clusters": clustering.cluster_centroids(labelled),
        "summary": reports.insight_summary(clean, 2.0, largest),
        "day_hour": breakdowns.day_hour_matrix(clean),
        "top_categories": breakdowns.top_categories(clean, 10),
    }.items():
        rows.append((name, _save(frame, f"{out}/{name}"), f"{out}/{name}"))
    weekly_csv, district_csv = f"{out}/weekly_csv", f"{out}/district_csv"
    exports.export_weekly_csv(report, weekly_csv)
    exports.export_district_csv(ranking, district_csv)
    rows.append(("weekly_csv", exports.read_weekly_csv(spark, weekly_csv).count(), weekly_csv))
    rows.append(("district_csv", exports.read_district_csv(spark, district_csv).count(), district_csv))
    return _manifest(spark, rows)
