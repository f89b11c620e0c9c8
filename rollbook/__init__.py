"""rollbook: school attendance analytics on Spark.

From school calendars, daily enrolment snapshots, class-period records and
per-state attendance feeds, rollbook computes a daily attendance snapshot for
every enrolled student (period counts for the day and attendance rates for the
year to date and the last five school days), keeps those snapshots in a
date-partitioned history table that can be reloaded safely, backfills ranges
of dates in one job, and exposes each school's latest day.

Every transformation is a plain function from DataFrames to a DataFrame built
from built-in Spark SQL expressions, so Catalyst can prune, push down and
combine the work.
"""

from rollbook.session import get_or_create_session, work_area

__all__ = ["get_or_create_session", "work_area"]
