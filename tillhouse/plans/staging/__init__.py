"""Transformations from raw tables to cleaned, typed staging tables."""
