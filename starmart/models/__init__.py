"""Fitted models, forecasts and record linkage."""
