"""Structured Streaming form of the daily report."""
