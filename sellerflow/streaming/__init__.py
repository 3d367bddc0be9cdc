"""Structured Streaming forms of the periodic jobs: purchase lines are processed as files land."""
