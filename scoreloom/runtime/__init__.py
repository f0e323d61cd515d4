"""Runtime utilities for jobs: shared scratch space, file system access and concurrent actions."""
