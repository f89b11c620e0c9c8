"""Reference SQL (DuckDB) for the daily snapshot and the history-table jobs.

Statements run over the input tables registered under their own names, for
run date 2024-11-18 loaded the same day.
"""

from rollbook.operators.reference import (
    BASE,
    BASE_COLUMNS,
    CUTOFFS,
    DAY_ROWS,
    PERIODS_TODAY,
    PERIODS_TRAILING,
    PERIODS_YTD,
)

# The day rows, widened by one relation of metrics after another.
SNAPSHOT = f"""{BASE}, {CUTOFFS}, {DAY_ROWS}, {PERIODS_TODAY}, {PERIODS_YTD}, {PERIODS_TRAILING},
by_student AS (
    FROM periods_today FULL JOIN periods_ytd USING (student_id) FULL JOIN periods_window USING (student_id)
), by_state AS (
    FROM day_rates FULL JOIN day_rates_window USING (state, student_id)
), snapshot AS (
    SELECT {BASE_COLUMNS}, COLUMNS('^num_periods.*'), COLUMNS('^pct_days.*'), COLUMNS('^pct_periods.*')
    FROM base LEFT JOIN by_student USING (student_id) LEFT JOIN by_state USING (state, student_id)
)"""

DAILY_ATTENDANCE_SQL = f"WITH {SNAPSHOT} SELECT * FROM snapshot"

# The 22 metric columns as NULLs, for stored rows seeded from base columns.
NULL_METRICS = ", ".join(
    [f"CAST(NULL AS BIGINT) AS num_periods{c}_today" for c in [
        "", "_present", "_present_tardy", "_present_not_tardy", "_absent",
        "_absent_unreconciled", "_absent_excused", "_absent_unexcused"]]
    + [f"CAST(NULL AS DOUBLE) AS {c}" for c in [
        "pct_days_present_ytd", "pct_days_tardy_ytd",
        "pct_days_present_prior_5_school_days", "pct_days_tardy_prior_5_school_days",
        "pct_periods_present_ytd", "pct_periods_present_tardy_ytd", "pct_periods_absent_ytd",
        "pct_periods_absent_excused_ytd", "pct_periods_absent_unexcused_ytd",
        "pct_periods_present_prior_5_school_days",
        "pct_periods_present_tardy_prior_5_school_days",
        "pct_periods_absent_prior_5_school_days",
        "pct_periods_absent_excused_prior_5_school_days",
        "pct_periods_absent_unexcused_prior_5_school_days"]])

SEEDED_HISTORY = f"""seeded AS (
    SELECT {BASE_COLUMNS}, {NULL_METRICS} FROM attendance_history
)"""

# The history table after loading the run date once: the date's stored rows
# are replaced by the snapshot.
RELOAD_ATTENDANCE_DAY_SQL = f"""WITH {SNAPSHOT}, {SEEDED_HISTORY}
SELECT * FROM seeded WHERE school_date <> DATE '2024-11-18'
UNION ALL
SELECT * FROM snapshot"""

DAILY_ATTENDANCE_RUN_SQL = DAILY_ATTENDANCE_SQL

APPEND_ROWS_SQL = f"""WITH {SNAPSHOT}, {SEEDED_HISTORY}
SELECT * FROM seeded
UNION ALL
SELECT * FROM snapshot"""

REPLACE_DAY_SQL = f"""WITH {SNAPSHOT}, {SEEDED_HISTORY}
SELECT * FROM seeded WHERE school_date NOT IN (DATE '2024-11-15', DATE '2024-11-18')
UNION ALL
SELECT * FROM snapshot"""

PUBLISH_VIEW_SQL = f"""WITH {SNAPSHOT}, {SEEDED_HISTORY}, loaded AS (
    SELECT * FROM seeded WHERE school_date <> DATE '2024-11-18'
    UNION ALL
    SELECT * FROM snapshot
), latest AS (
    SELECT site_id, MAX(school_date) AS last_school_day FROM loaded
    WHERE site_id <> 1 GROUP BY site_id
)
SELECT l.* FROM loaded l
JOIN latest m ON l.site_id = m.site_id AND l.school_date = m.last_school_day"""

DELETE_DAY_SQL = f"""SELECT {BASE_COLUMNS} FROM attendance_history
WHERE school_date <> DATE '2024-11-15'"""
