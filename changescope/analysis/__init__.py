"""Analytical queries over the stored history of repository snapshots."""
