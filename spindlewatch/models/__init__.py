"""Models that are trained and applied with Spark, and saved as small tables."""
