"""Structured Streaming jobs: ingest, windowed counts, sessions, reports and leaderboards."""
