"""Sales analysis: revenue by product, category, tag and day, and market basket analysis."""
