"""Data sources and sinks: landing areas, exports, change logs and stored tables."""
