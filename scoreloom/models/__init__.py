"""The model storage format and its scoring implementations."""
