"""The dashboard refresh and the batch run write every panel they list."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import cleaning, weekly
from blotter.plans import composite, jobs, tables


def test_dashboard_refresh_panels(spark, small_dir):
    manifest = {r.panel: r for r in jobs.dashboard_refresh(spark, small_dir).collect()}
    assert set(manifest) >= {"headlines", "weekly", "districts", "top_categories", "clusters",
                             "insights", "recommendations", "preview"}
    sel = composite.latest_selection(tables.selections(spark, small_dir)).collect()[0]
    clean = cleaning.filter_incidents(tables.clean_incidents(spark, small_dir), sel.years or (),
                                      sel.categories or (), sel.districts or ())
    assert manifest["weekly"].rows == weekly.weekly_counts(clean).count()
    head = spark.read.parquet(manifest["headlines"].path).collect()[0]
    assert head.total_crimes == clean.count()
    sizes = spark.read.parquet(manifest["clusters"].path).agg(F.sum("size")).collect()[0][0]
    assert sizes == min(clean.count(), 40_000)
    assert manifest["recommendations"].rows == 3 and manifest["headlines"].rows == 1


def test_batch_run_outputs(spark, small_dir):
    manifest = {r.panel: r for r in jobs.notebook_batch_run(spark, small_dir).collect()}
    clean_rows = tables.clean_incidents(spark, small_dir).count()
    assert manifest["clean_incidents"].rows == clean_rows
    assert manifest["weekly_csv"].rows == manifest["weekly"].rows
    assert manifest["district_csv"].rows == manifest["districts"].rows
    assert manifest["elbow"].rows == 14
    sizes = spark.read.parquet(manifest["clusters"].path).agg(F.sum("size")).collect()[0][0]
    assert sizes == clean_rows
