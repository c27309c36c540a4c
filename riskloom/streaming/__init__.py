"""Structured Streaming jobs: publisher, scorer, consumer and monitors."""
