"""Default business settings for jobs; callers can override them."""

from datetime import date

# As-of date for valuing stock and classifying orders as delivered or in transit.
BUSINESS_DATE = date(2025, 9, 28)

# Day columns (d_<n>) to load from the store export: the two years up to the business date.
EXPORT_DAYS = range(1184, 1914)

SERVICE_LEVEL = 0.95
HOLDOUT_DAYS = 28
HORIZONS = (7, 14, 28)
SEED = 42
