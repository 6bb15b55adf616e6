"""Forecasting, risk, estimation and clustering models trained on historical data."""
