"""Readers for the raw inputs and the staging steps that type them."""
