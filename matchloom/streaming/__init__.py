"""Structured Streaming jobs that incrementally update tables as new deliveries arrive."""
