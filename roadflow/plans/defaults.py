"""Default parameters of the packaged jobs.

The collection window runs fourteen days from 2026-03-01 00:00 UTC; reports
are computed as of its close unless a caller passes another clock.
"""

import datetime as _dt

# As-of clock for recent-readings reports: 2026-03-15 00:00:00 UTC, epoch seconds.
AS_OF = 1773532800
# Link shown by the history panel by default.
HISTORY_LINK_ID = "1000000057"
# Camera shown by the lookup panel by default.
CAMERA_ID = "1"
# Root of the live speed API, without a trailing slash.
API_BASE = "http://api.example:8088"
# Insertion time stamped on cameras added by a seeding run.
SEED_RUN_AT = _dt.datetime(2026, 3, 1, 0, 0, 0)
# Local clock of the road network: UTC+9.
LOCAL_OFFSET_HOURS = 9
# Seed of the reproducible reading sample.
SAMPLE_SEED = 42
# First and last second of the collection window, as whole hours.
COLLECTED = (1772323200, AS_OF)
# Days that forecasts are tried on: the second week of the window.
BACKTEST_DAYS = (_dt.date(2026, 3, 8), _dt.date(2026, 3, 14))
