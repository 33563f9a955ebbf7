"""Structured Streaming jobs: popularity per interval, message ingest,
shelf-event aggregates, visit state and live cart suggestions."""
