"""Structured Streaming jobs that incrementally update stored tables, applying each micro-batch exactly once."""
