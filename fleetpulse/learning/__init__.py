"""Spark ML models trained on user questions and device activity."""
