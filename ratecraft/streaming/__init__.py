"""Structured Streaming jobs over rating exports that land as files."""
