"""Near-duplicate detection with MinHash and an LSH forest. The entry points are in ``groups``."""
