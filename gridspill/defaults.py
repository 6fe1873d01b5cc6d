"""Default job settings."""

from datetime import date

from gridspill.functions.dates import DateRange

# Time zone for report dates, calendar features and recommendations.
LOCAL_TIMEZONE = "America/Los_Angeles"

# Region label for a system that is not split into zones: the California grid operator.
SYSTEM_LABEL = "CAISO"

# Business date of a run. Jobs never read the system clock, so reruns are deterministic;
# the CLI passes the current date.
TODAY = date(2026, 3, 29)

# Date ranges for which capacity is listed and for which every daily report is expected to be downloaded.
CAPACITY_DATES = DateRange.between("2025-10-15", "2026-03-31")
DOWNLOAD_DATES = DateRange.between("2026-03-06", "2026-03-10")

# Historical origin dates for which forecast inputs are rebuilt.
HISTORICAL_ORIGIN_DATES = DateRange.between("2026-01-31", "2026-03-31")

# A forecast covers two full UTC days from 00:00 UTC on the business date.
HORIZON_HOURS = 48

# The last 60 days of history are held out as the test set.
TEST_SPAN_HOURS = 1440

# Retention period for superseded files, so that in-flight reads of an older table version can finish.
RETENTION_HOURS = 24.0
