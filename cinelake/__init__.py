"""A movie catalogue platform on Spark: page ingestion, lake, warehouse, reports, recommendations."""
