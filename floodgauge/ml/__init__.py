"""Spark ML models, feature engineering and evaluation metrics."""
