"""Similarity search for accounts and properties."""
