"""Ingestion of landed files into raw tables."""
