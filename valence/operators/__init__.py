"""Batch operators implemented as DataFrame transformations."""
