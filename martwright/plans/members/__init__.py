"""Missing-value imputation for member records and profiling of health check-ups."""
