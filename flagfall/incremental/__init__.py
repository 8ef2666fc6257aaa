"""Incremental table updates whose cost scales with the changed data rather than the full history."""
