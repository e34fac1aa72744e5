"""Audits, tests and profiles of the raw tables."""
