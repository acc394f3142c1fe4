"""Structured Streaming import and rollup maintenance."""
