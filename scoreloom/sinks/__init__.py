"""Writers for folders, datasets, keyed tables, databases and message topics."""
