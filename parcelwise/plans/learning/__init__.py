"""Spark ML alternatives to the rule-based logic."""
