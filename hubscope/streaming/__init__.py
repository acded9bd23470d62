"""Structured Streaming jobs over archived replies arriving as files."""
