"""Structured Streaming jobs. Each runs continuously or drains its backlog, and resumes exactly where it stopped."""
