"""Default date boundaries for the training, validation and forecast periods."""

from datetime import date

TRAIN_END = date(2021, 12, 31)
VALIDATION_START = date(2022, 1, 1)
HISTORY_END = date(2022, 12, 31)
FORECAST_DAYS = 548

# Cutoff date for the mid-year analysis.
REVIEW_DATE = date(2022, 6, 30)
