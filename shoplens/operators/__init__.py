"""DataFrame-to-DataFrame building blocks of the report and telemetry jobs."""
