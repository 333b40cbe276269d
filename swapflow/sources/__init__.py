"""Schemas and readers for the raw input tables."""
