"""Incremental order cleaning: a Structured Streaming job and daily insert-if-new merges."""
