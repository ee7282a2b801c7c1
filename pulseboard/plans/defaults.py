"""Default parameters of the runnable jobs.

Operators never read the clock; a job run by a scheduler passes its own
``as_of``/``now``/``day``. These defaults describe one fixed run over the
example event logs (events from 2025-06-01 to 2025-07-15), so that every job
can be run and compared without arguments.
"""

import datetime as dt

# Reports run the morning after the last full day.
AS_OF = dt.date(2025, 7, 16)
# Retention and audience flow count through the last full day.
LAST_DAY = dt.date(2025, 7, 15)
# Alert runs judge the last closed 15-minute bucket before this instant.
NOW = dt.datetime(2025, 7, 15, 19, 45)
# The day processed by the daily slice job.
DAY = dt.date(2025, 7, 14)
# Incremental slice runs pick up rows inserted after this instant.
SINCE = dt.datetime(2025, 7, 15, 0, 0)

SERIES_DAYS = 14
BUCKET_SECONDS = 15 * 60
THRESHOLD = 0.3

SEED = 20250616
REPLICATES_BOOTSTRAP = 2000
REPLICATES_AA = 10000
# A/A subsample size; the job refuses arms that hold fewer users.
AA_SIZE = 500
