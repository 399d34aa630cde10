"""Customer analytics: retention, value scoring and identity resolution."""
