"""Analytical marts for the gold layer, one per module."""
