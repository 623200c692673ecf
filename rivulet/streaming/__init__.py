"""Streaming runners and per-key state."""
