"""Schemas and readers of the raw input tables, batch and streaming."""
