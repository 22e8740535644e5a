"""Default reporting period for all jobs: the May 2025 month-end close.

Fixed defaults make reruns of that close reproducible. A scheduler passes its own run time, or `None`
to use the current time.
"""

from datetime import date, datetime

RUN_AT = datetime(2025, 6, 1, 6)
AS_OF = RUN_AT.date()

# Ingestion time of the exports, which extend two weeks beyond the feeds.
EXPORTS_LOADED_AT = datetime(2025, 6, 15, 6)

# Batch boundaries for incremental loads.
ATTRIBUTION_CUTOFFS = (date(2025, 5, 1), date(2025, 5, 16))
INVOICE_CUTOFFS = (date(2025, 4, 1), date(2025, 5, 1))

# Cutoff for the daily mart's initial load, and the date range backfilled afterwards.
LEDGER_LOAD_CUTOFF = date(2025, 5, 15)
BACKFILL_FIRST = date(2025, 5, 12)
BACKFILL_LAST = date(2025, 5, 31)

# The first date excluded from each model's training data.
ORDER_HOLDOUT_START = date(2025, 5, 1)
SESSION_HOLDOUT_START = date(2025, 5, 11)
FORECAST_START = date(2025, 5, 18)
