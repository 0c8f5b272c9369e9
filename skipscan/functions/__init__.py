"""Column expressions for timestamps, JSON and filters. Nothing in this package triggers a Spark job."""
