"""Time series, diagnostics and forecasts of monthly vehicle sales, in total, by region and by model."""
