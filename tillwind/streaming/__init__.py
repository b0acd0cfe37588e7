"""Structured Streaming jobs that incrementally update tables from order changes and weather data."""
