"""Forecasting, forecast evaluation and cross-ticker models."""
