"""Default parameters for the recurring jobs. Each can be overridden with a job argument."""

# Included in published documents so that consumers can identify the source ERP system.
SOURCE_ID = "ERP"

# Purchase orders, receipts and vouchers dated before this cutoff are not published.
HISTORY_START = "2020-01-01"

# As-of date for payables aging.
REPORT_DATE = "2025-01-01"

# Train/test split dates: models are trained on earlier data and evaluated on the rest.
SCORING_START = "2024-01-01"
FORECAST_START = "2024-10-01"
