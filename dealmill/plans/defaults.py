"""Default dates and timestamps for time-dependent jobs. No job reads the system clock, so runs are reproducible."""

from datetime import date, datetime

AS_OF = datetime(2025, 7, 1)
PURGE_CUTOFF = datetime(2025, 1, 1)
FIRST_REPORT_DAY = date(2024, 7, 1)
LAST_REPORT_DAY = date(2025, 6, 30)
