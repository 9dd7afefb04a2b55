"""Iterative graph algorithms that checkpoint state to scratch tables to truncate lineage."""
