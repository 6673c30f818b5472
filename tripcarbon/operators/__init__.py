"""Cleaning, enrichment and data-quality operators on trip DataFrames."""
