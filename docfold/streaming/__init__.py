"""Structured Streaming versions of the document and log jobs."""
