"""Spark ML models over per-customer features: clusters, churn and value forecasts."""
