"""Pricing A/B test analysis, from raw exports to significance tests, daily rates and segment breakdowns."""
