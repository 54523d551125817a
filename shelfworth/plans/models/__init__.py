"""Forecasting and estimation models, trained in Spark on the full tables."""
