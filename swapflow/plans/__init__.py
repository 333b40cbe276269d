"""Enrichment steps, implemented as DataFrame transformations."""
