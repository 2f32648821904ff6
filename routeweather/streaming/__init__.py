"""Structured Streaming jobs over landing flight files and weather responses."""
