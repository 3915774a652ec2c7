"""Structured Streaming versions of the request, metric and alert jobs."""
