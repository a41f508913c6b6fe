"""Revenue forecasting models, fitted with Spark ML or implemented as aggregations."""
