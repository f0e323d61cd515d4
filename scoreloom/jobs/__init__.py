"""Batch job entry points. Each reads its input, runs a job end to end and writes the results."""
