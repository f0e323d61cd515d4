"""Learners and experiments. Each produces a model compatible with the scoring jobs."""
