"""Reference SQL (DuckDB) for the data-quality reports and summaries.

Statements run over the input tables registered under their own names.
"""

from rollbook.operators.reference import BASE, FEEDS, RUN_DATE, SESSIONS, _pct

PERIOD_COUNTS_ALL_DAYS_SQL = """SELECT student_id, school_date,
    COUNT(*) AS num_periods_today,
    COUNT(*) FILTER (WHERE is_present) AS num_periods_present_today,
    COUNT(*) FILTER (WHERE is_present AND is_tardy) AS num_periods_present_tardy_today,
    COUNT(*) FILTER (WHERE is_present AND (is_tardy IS NULL OR NOT is_tardy))
        AS num_periods_present_not_tardy_today,
    COUNT(*) FILTER (WHERE NOT is_present) AS num_periods_absent_today,
    COUNT(*) FILTER (WHERE NOT is_present AND is_unreconciled_absence)
        AS num_periods_absent_unreconciled_today,
    COUNT(*) FILTER (WHERE NOT is_present AND is_excused) AS num_periods_absent_excused_today,
    COUNT(*) FILTER (WHERE NOT is_present AND NOT is_excused)
        AS num_periods_absent_unexcused_today
FROM period_attendance WHERE student_id IS NOT NULL
GROUP BY student_id, school_date"""

SITE_DAILY_SUMMARY_SQL = f"""SELECT site_id, school_date,
    COUNT(DISTINCT student_id) AS n_students, COUNT(*) AS n_periods,
    COUNT(*) FILTER (WHERE is_present) AS n_present,
    COUNT(*) FILTER (WHERE NOT is_present) AS n_absent,
    {_pct("COUNT(*) FILTER (WHERE is_present)", "COUNT(*)")} AS pct_present
FROM period_attendance GROUP BY site_id, school_date"""

HISTORY_SITE_DAILY_RATES_SQL = f"""SELECT site_id, school_date, is_expeditions,
    COUNT(*) AS n_days,
    COUNT(*) FILTER (WHERE is_present) AS n_present,
    COUNT(*) FILTER (WHERE is_present AND is_tardy) AS n_tardy,
    {_pct("COUNT(*) FILTER (WHERE is_present)", "COUNT(*)")} AS pct_present,
    {_pct("COUNT(*) FILTER (WHERE is_present AND is_tardy)", "COUNT(*)")} AS pct_tardy
FROM attendance_history GROUP BY site_id, school_date, is_expeditions"""

HISTORY_STUDENT_YTD_RATES_SQL = f"""SELECT student_id, academic_year, COUNT(*) AS n_days,
    {_pct("COUNT(*) FILTER (WHERE is_present)", "COUNT(*)")} AS pct_present,
    {_pct("COUNT(*) FILTER (WHERE is_present AND is_tardy)", "COUNT(*)")} AS pct_tardy
FROM attendance_history WHERE student_id IS NOT NULL GROUP BY student_id, academic_year"""

STUDENT_PERIOD_RATES_BY_YEAR_SQL = f"""SELECT student_id, academic_year, COUNT(*) AS n_periods,
    {_pct("COUNT(*) FILTER (WHERE is_present)", "COUNT(*)")} AS pct_periods_present,
    {_pct("COUNT(*) FILTER (WHERE is_present AND is_tardy)", "COUNT(*)")} AS pct_periods_present_tardy,
    {_pct("COUNT(*) FILTER (WHERE NOT is_present)", "COUNT(*)")} AS pct_periods_absent,
    {_pct("COUNT(*) FILTER (WHERE NOT is_present AND is_excused)", "COUNT(*)")} AS pct_periods_absent_excused,
    {_pct("COUNT(*) FILTER (WHERE NOT is_present AND NOT is_excused)", "COUNT(*)")} AS pct_periods_absent_unexcused
FROM period_attendance WHERE student_id IS NOT NULL GROUP BY student_id, academic_year"""

LATEST_DAY_SITE_SUMMARY_SQL = f"""WITH latest AS (
    SELECT h.* FROM attendance_history h
    JOIN (SELECT site_id, MAX(school_date) AS d FROM attendance_history
          WHERE site_id <> 1 GROUP BY site_id) m
      ON h.site_id = m.site_id AND h.school_date = m.d
)
SELECT site_id, school_date, COUNT(*) AS n_rows, COUNT(DISTINCT student_id) AS n_students,
    {_pct("COUNT(*) FILTER (WHERE is_present)", "COUNT(*)")} AS pct_present
FROM latest GROUP BY site_id, school_date"""

SIS_CONFLICTS_SQL = f"""WITH {FEEDS}
SELECT state, sis_student_id, school_date, COUNT(*) AS n_rows,
    COUNT(DISTINCT value) AS n_values
FROM feeds WHERE sis_student_id IS NOT NULL AND school_date IS NOT NULL
GROUP BY state, sis_student_id, school_date
HAVING COUNT(DISTINCT value) >= 2"""

ROSTER_WITHOUT_SIS_SQL = f"""WITH {FEEDS}, {SESSIONS}
SELECT s.student_id, s.sis_student_id, s.site_id, s.state
FROM students s
WHERE s.site_id IN (SELECT site_id FROM open_sites)
  AND NOT EXISTS (SELECT 1 FROM feeds f
                  WHERE f.state = s.state AND f.sis_student_id = s.sis_student_id
                    AND f.school_date = {RUN_DATE})"""

SIS_ORPHANS_SQL = f"""WITH {FEEDS}
SELECT state, sis_student_id, raw_date, value FROM feeds f
WHERE sis_student_id IS NULL
   OR sis_student_id NOT IN (SELECT sis_student_id FROM enrolment_roster
                             WHERE sis_student_id IS NOT NULL)"""

PERIODS_WITHOUT_ROSTER_SQL = """SELECT p.school_date, COUNT(*) AS n_rows,
    COUNT(DISTINCT p.student_id) AS n_students
FROM period_attendance p
WHERE NOT EXISTS (SELECT 1 FROM enrolment_roster r
                  WHERE r.student_id = p.student_id AND r.school_date = p.school_date)
GROUP BY p.school_date"""

DUPLICATE_PERIOD_ROWS_SQL = """SELECT as_of, school_date, student_id, site_id, period_order,
    academic_year, is_present, is_tardy, is_excused, is_unreconciled_absence, COUNT(*) AS copies
FROM period_attendance
GROUP BY ALL HAVING COUNT(*) >= 2"""

LATE_PERIOD_ROWS_SQL = """SELECT school_date, COUNT(*) AS n_rows,
    COUNT(*) FILTER (WHERE as_of > school_date) AS n_late,
    CAST(GREATEST(MAX(date_diff('day', school_date, as_of)), 0) AS BIGINT) AS max_lag_days
FROM period_attendance GROUP BY school_date"""

_YEAR = "year(school_date) + CASE WHEN month(school_date) >= 7 THEN 1 ELSE 0 END"

ACADEMIC_YEAR_MISMATCHES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, school_date, academic_year, COUNT(*) AS n_rows FROM {t}
WHERE academic_year IS NULL OR academic_year <> {_YEAR}
GROUP BY school_date, academic_year"""
    for t in ["enrolment_roster", "period_attendance", "attendance_history"])

ROSTER_STATE_VALUES_SQL = """SELECT state, COUNT(*) AS n_rows FROM enrolment_roster
WHERE state IS NULL OR state NOT IN ('CA', 'WA', 'OR') GROUP BY state"""

CROSS_STATE_ENROLMENTS_SQL = """SELECT student_id, school_date, COUNT(DISTINCT site_id) AS n_sites
FROM enrolment_roster WHERE student_id IS NOT NULL
GROUP BY student_id, school_date
HAVING COUNT(*) FILTER (WHERE state = 'CA') > 0 AND COUNT(*) FILTER (WHERE state = 'WA') > 0"""

SITE_CHANGES_SQL = """WITH days AS (
    SELECT student_id, school_date, MIN(site_id) AS site_id FROM enrolment_roster
    WHERE student_id IS NOT NULL AND site_id IS NOT NULL
    GROUP BY student_id, school_date HAVING COUNT(DISTINCT site_id) = 1
), ordered AS (
    SELECT *, LAG(site_id) OVER (PARTITION BY student_id ORDER BY school_date) AS from_site_id
    FROM days
)
SELECT student_id, school_date AS change_date, from_site_id, site_id AS to_site_id
FROM ordered WHERE from_site_id IS NOT NULL AND from_site_id <> site_id"""

HISTORY_DRIFT_SQL = f"""WITH {BASE.replace(RUN_DATE, "DATE '2024-11-15'")}, stored AS (
    SELECT DISTINCT student_id, site_id, is_present, is_tardy FROM attendance_history
    WHERE school_date = DATE '2024-11-15'
), fresh AS (
    SELECT DISTINCT student_id, site_id, is_present, is_tardy FROM base
)
(SELECT 'stored' AS side, * FROM (SELECT * FROM stored EXCEPT SELECT * FROM fresh))
UNION ALL
(SELECT 'recomputed' AS side, * FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stored))"""

CHRONIC_ABSENCE_SQL = f"""WITH per_day AS (
    SELECT site_id, academic_year, student_id, school_date, bool_or(is_present) AS is_present
    FROM attendance_history
    WHERE student_id IS NOT NULL AND site_id IS NOT NULL AND is_present IS NOT NULL
    GROUP BY ALL
), per_student AS (
    SELECT site_id, academic_year, student_id, COUNT(*) AS n,
        COUNT(*) FILTER (WHERE is_present) AS k
    FROM per_day GROUP BY site_id, academic_year, student_id
)
SELECT site_id, academic_year, COUNT(*) AS n_students,
    COUNT(*) FILTER (WHERE k * 100 < n * 90) AS n_chronic,
    {_pct("COUNT(*) FILTER (WHERE k * 100 < n * 90)", "COUNT(*)")} AS pct_chronic
FROM per_student GROUP BY site_id, academic_year"""

ENROLMENT_SPELLS_SQL = """WITH owners AS (
    SELECT sis_student_id, any_value(student_id) AS owner FROM enrolment_roster
    WHERE sis_student_id IS NOT NULL AND student_id IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT student_id) = 1
), days AS (
    SELECT DISTINCT coalesce(student_id, owner) AS student_id, site_id, school_date
    FROM enrolment_roster LEFT JOIN owners USING (sis_student_id)
    WHERE coalesce(student_id, owner) IS NOT NULL
), gaps AS (
    SELECT *, lag(school_date) OVER (PARTITION BY student_id, site_id ORDER BY school_date) AS before FROM days
), starts AS (
    SELECT student_id, site_id, school_date, before IS NULL OR EXISTS (
        SELECT 1 FROM school_calendar c WHERE c.site_id = gaps.site_id AND c.is_school_day
            AND c.calendar_date > gaps.before AND c.calendar_date < gaps.school_date) AS is_start
    FROM gaps
), numbered AS (
    SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY student_id, site_id ORDER BY school_date) AS spell
    FROM starts
)
SELECT student_id, site_id, min(school_date) AS first_date, max(school_date) AS last_date, count(*) AS n_days,
    max(school_date) = (SELECT max(school_date) FROM enrolment_roster) AS is_current
FROM numbered GROUP BY student_id, site_id, spell"""

SKIPPED_CLASSES_SQL = """WITH slots AS (
    SELECT student_id, school_date, period_order,
        CASE WHEN count(*) FILTER (WHERE is_present) > 0 THEN 'attended'
             WHEN count(*) FILTER (WHERE NOT is_present AND is_excused) > 0 THEN 'excused'
             WHEN count(*) FILTER (WHERE NOT is_present AND NOT is_excused) > 0 THEN 'skipped' END AS outcome
    FROM period_attendance
    WHERE student_id IS NOT NULL AND school_date IS NOT NULL AND period_order IS NOT NULL
    GROUP BY ALL
)
SELECT student_id, CAST(year(school_date + INTERVAL 6 MONTH) AS BIGINT) AS academic_year, period_order,
    count(*) FILTER (WHERE outcome = 'attended') AS n_attended,
    count(*) FILTER (WHERE outcome = 'skipped') AS n_skipped,
    max(school_date) FILTER (WHERE outcome = 'skipped') AS last_skipped
FROM slots
WHERE (student_id, school_date) IN (SELECT (student_id, school_date) FROM slots WHERE outcome = 'attended')
GROUP BY ALL HAVING count(*) FILTER (WHERE outcome = 'skipped') > 0"""

REPAIR_HISTORY_SQL = """SELECT DISTINCT * FROM attendance_history h
WHERE student_id IS NULL OR site_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM attendance_history n
    WHERE n.student_id = h.student_id AND n.site_id = h.site_id AND n.school_date = h.school_date AND n.as_of > h.as_of)"""

ABSENCE_SURGES_SQL = """WITH students AS (
    SELECT site_id, school_date, student_id, max(is_present::INT) AS present FROM attendance_history
    WHERE site_id IS NOT NULL AND student_id IS NOT NULL AND is_present IS NOT NULL GROUP BY ALL
), days AS (
    SELECT site_id, school_date, count(*) AS n_students, count(*) - sum(present)::BIGINT AS n_absent,
        row_number() OVER (PARTITION BY site_id ORDER BY school_date) AS place
    FROM students GROUP BY site_id, school_date
), compared AS (
    SELECT d.site_id, d.school_date, d.n_students, d.n_absent, sum(e.n_absent)::DOUBLE / sum(e.n_students)::DOUBLE AS p
    FROM days d JOIN days e ON e.site_id = d.site_id AND e.place BETWEEN d.place - 20 AND d.place - 1
    GROUP BY ALL HAVING count(*) = 20
)
SELECT site_id, school_date, n_students, n_absent, n_students * p AS expected_absent FROM compared
WHERE n_absent - n_students * p > 3 * sqrt(n_students * p * (1 - p))"""
