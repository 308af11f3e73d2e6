"""Structured Streaming jobs that keep the outputs current as logs and records land."""
