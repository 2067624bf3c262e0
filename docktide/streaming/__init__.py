"""Structured Streaming jobs. Each job accepts late data and resumes from its checkpoint."""
