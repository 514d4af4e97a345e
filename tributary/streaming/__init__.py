"""Structured Streaming: runners, windowed aggregates with lateness, and per-key state."""
