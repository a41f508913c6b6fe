"""Daily features for revenue forecasting, either shop-wide or as one time series per key."""
