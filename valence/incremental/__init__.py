"""Persisted tables updated incrementally from a change feed. Applying a batch is idempotent."""
