"""Structured Streaming jobs that keep warehouse tables current as feed files land."""
