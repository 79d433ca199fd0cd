"""Reports, quality checks, analytics and the end-to-end pipelines."""
