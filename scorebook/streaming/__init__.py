"""Incremental staging and tables as event-file lines land (Structured Streaming)."""
