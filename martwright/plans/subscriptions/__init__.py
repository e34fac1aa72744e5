"""Imbalanced classification to predict which users buy the yearly subscription."""
