"""Incremental loading of landed exports with Structured Streaming."""
