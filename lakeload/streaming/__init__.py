"""Recurring loads of newly landed files with Structured Streaming."""
