"""Models trained on the silver table for delay analysis, forecasting and anomaly detection."""

from datetime import date

# Default train/test split date: predictive models train on earlier flights and are evaluated on the rest.
DEFAULT_CUTOFF = date(2023, 1, 1)
