"""Forecasting, imputation and scoring models trained on the feeds."""
