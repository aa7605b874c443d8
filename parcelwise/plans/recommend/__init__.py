"""Property recommendations for accounts."""
