"""Store, browse, profile and score payment-card transactions on Spark."""

__version__ = "0.1.0"
