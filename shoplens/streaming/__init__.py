"""Structured Streaming forms of the report and telemetry jobs."""
