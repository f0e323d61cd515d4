"""Local (per-prediction) and global (model-level) explanations."""
