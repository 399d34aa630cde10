"""Main-text extraction from web pages. The entry point is in ``main_text``."""
