"""Structured Streaming jobs that incrementally update tables as interviews and deliveries arrive."""
