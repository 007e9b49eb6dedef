"""Structured Streaming jobs. Each job stores its tables and its checkpoint in a single directory."""
