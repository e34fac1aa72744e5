"""Cleaning, sales summaries and lost-order analysis for manually entered shop orders."""
