"""Materialized views of site traffic, updated incrementally as events are logged.

Each view reads INSERTs from the change logs, applies the staging cleaning rules and updates only
the stored rows that a micro-batch affects. Results do not depend on micro-batch boundaries.
"""
