"""Behavioural profiling and segmentation of credit card customers."""
