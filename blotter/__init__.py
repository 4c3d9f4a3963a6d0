"""blotter: incident analytics on Spark.

Composable DataFrame functions that clean raw police incident extracts, find
abnormal weeks, rank and link districts, score surges on a spatial grid,
cluster hotspots, break activity down by time and category, merge late
delivery files, and export the tables a dashboard or map draws.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
