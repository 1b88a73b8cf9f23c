"""Incremental jobs on Structured Streaming: arriving uploads and staged contributions."""
