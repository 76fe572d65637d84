"""Readers for raw inputs and stored tables."""
