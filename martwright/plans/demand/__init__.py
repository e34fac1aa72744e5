"""Hourly play demand prediction from calendar and weather features."""
