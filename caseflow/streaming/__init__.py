"""Structured Streaming jobs that read feed lines or case updates from landing directories."""
