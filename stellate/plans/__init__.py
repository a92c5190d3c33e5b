"""Load pipelines, reports and analytics, each a function of (spark, source folder)."""
