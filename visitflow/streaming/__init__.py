"""Structured Streaming versions of the loads: flatten, typed export, windows, joins."""
