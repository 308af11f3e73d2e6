"""Readers and writers: raw logs, digitized literature, typed CSV stages and report sinks."""
