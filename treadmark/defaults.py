"""Run-wide defaults shared by every job."""

from datetime import date

# Run date the published tables are computed for, unless a caller passes one.
DEFAULT_AS_OF = date(2026, 11, 1)

# Vendor whose feed is excluded from market allocation and eligibility.
EXCLUDED_MARKET_VENDOR = 50
# Vendor whose feed is excluded from price indexing.
EXCLUDED_PRICE_VENDOR = 9999

# Trailing lookbacks, in months, of the area price index.
PRICE_LOOKBACKS = (1, 3, 6, 12)
# Horizons, in months, of the nightly scorecard.
SCORECARD_HORIZONS = (3, 6, 12)

# Tires in one set, used by the per-set cost and turns measures.
SET_SIZE = 4
