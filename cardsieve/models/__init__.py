"""Fraud model training, persistence and scoring."""
