"""Readers for the raw tables, the shared workspace of named tables, and sinks."""
