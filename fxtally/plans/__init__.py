"""End-to-end plans: the shared analytics pipeline and the report jobs."""
