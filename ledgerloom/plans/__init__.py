"""Lineage over raw tables, one entry point per query, whole-warehouse jobs, reference SQL."""
