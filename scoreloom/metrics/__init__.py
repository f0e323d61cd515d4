"""Evaluation metrics over scored rows, overall or per group."""
