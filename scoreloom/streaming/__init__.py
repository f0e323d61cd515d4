"""Structured Streaming entry points. Each resumes from the checkpoint in its output folder."""
