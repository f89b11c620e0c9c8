"""Backfill: load a range of run dates in one job, equal to loading them in date order.

Loading dates one by one makes each date read the rows written for the
earlier ones, but only through the twelve base columns, which are a pure
function of the inputs. So the whole range can be computed at once:

1. Build the base rows of every run date together.
2. The table as each date sees it is the stored rows of dates that are not
   being loaded, plus the base rows of the loaded dates before it.
3. Reduce period rows to partial counts per student, site, date and academic
   year, and bring each student's days and counts to one task.
4. Year-to-date totals are running sums per student and academic year,
   read off at each run date. Each day and count also leaves the trailing window
   at the fifth school day of its site after its date, so the window totals are
   the same running sums with that contribution taken out again from then on.

No step pairs run dates with rows; the only per-date tables are bounded by
the calendar. Writes go in chunks of run dates; each completed chunk is
recorded in a progress log beside the table, so a stopped job started again
with the same arguments skips finished dates and redoes the rest from scratch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.functions.classes import DAY_CLASSES, PERIOD_CLASSES, RATE_CLASSES, attendance_classes
from rollbook.functions.dates import academic_year, academic_year_of
from rollbook.functions.rates import rounded_percent
from rollbook.operators.calendar import (
    WEEKEND,
    RunCalendar,
    school_days,
    school_year_dates,
    skip_days,
)
from rollbook.operators.daily import FED_STATES, daily_base, sites_without_periods
from rollbook.operators.dates import RunDates, date_table
from rollbook.operators.joins import NULL_KEY_BUCKETS
from rollbook.plans import history as hist
from rollbook.session import ALL_JOIN_KEYS, SHUFFLE_CLEANUP, materialise, remove_made, setting
from rollbook.sources.tables import AttendanceInputs

TRAILING_SCHOOL_DAYS = 5
PROGRESS_FOLDER = "_backfill_progress"

# What a row does in the running sums of days: it reads them on its date,
# counts on later dates, and leaves the window.
_READ, _COUNT, _LEAVE = 0, 1, 2


def window_ends(calendar: DataFrame, n: int = TRAILING_SCHOOL_DAYS) -> DataFrame:
    """For every site and every date of its calendar span, the n-th school day after that date.

    A row dated ``school_date`` is inside the n-school-day window of a run
    date R >= school_date exactly while R is before that day; NULL when the
    site has fewer school days left. The table has one row per site and day
    of the calendar span, so it is bounded by the calendar, not by the data.
    """
    days = school_days(calendar)
    ordinal = Window.partitionBy("site_id").orderBy("calendar_date")
    numbered = days.withColumn("k", F.row_number().over(ordinal))
    spans = calendar.groupBy("site_id").agg(F.min("calendar_date").alias("first"),
                                            F.max("calendar_date").alias("last"))
    spine = spans.select("site_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY")))
                         .alias("d"))
    events = (numbered.select("site_id", F.col("calendar_date").alias("d"), F.lit(0).alias("kind"))
              .unionByName(spine.select("site_id", "d", F.lit(1).alias("kind"))))
    running = (Window.partitionBy("site_id").orderBy("d", "kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (events.withColumn("c", F.sum(1 - F.col("kind")).over(running))
               .where(F.col("kind") == 1)
               .select("site_id", F.col("d").alias("school_date"), (F.col("c") + n).alias("k")))
    ends = numbered.select("site_id", "k", F.col("calendar_date").alias("window_end"))
    return counted.join(ends, ["site_id", "k"], "left").select("site_id", "school_date", "window_end")


def site_window_bounds(calendar: DataFrame, n: int = TRAILING_SCHOOL_DAYS) -> DataFrame:
    """Per site: its calendar span and the n-th school day of the span (for earlier dates)."""
    days = school_days(calendar)
    ordinal = Window.partitionBy("site_id").orderBy("calendar_date")
    nth = (days.withColumn("k", F.row_number().over(ordinal)).where(F.col("k") == n)
           .select("site_id", F.col("calendar_date").alias("first_window_end")))
    spans = calendar.groupBy("site_id").agg(F.min("calendar_date").alias("span_first"),
                                            F.max("calendar_date").alias("span_last"))
    return spans.join(nth, "site_id", "left")


def with_window_end(rows: DataFrame, ends: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach ``window_end`` to rows keyed by (site_id, school_date).

    Dates inside a site's calendar span read it from ``ends``; earlier dates
    leave at the span's n-th school day; later dates and unknown sites never
    leave the window.
    """
    joined = (rows.join(ends, ["site_id", "school_date"], "left")
              .join(bounds, "site_id", "left"))
    before = F.col("school_date") < F.col("span_first")
    end = F.coalesce(F.col("window_end"), F.when(before, F.col("first_window_end")))
    return joined.withColumn("window_end", end).drop("span_first", "span_last",
                                                       "first_window_end")


def _sums(prefix: str, classes: list[str]) -> list[str]:
    return [f"{prefix}_n"] + [f"{prefix}_{c}" for c in classes]


_DAY_YTD = _sums("dy", DAY_CLASSES)
_DAY_WIN = _sums("dw", DAY_CLASSES)
_PER_YTD = _sums("py", RATE_CLASSES)
_PER_WIN = _sums("pw", RATE_CLASSES)

_STUDENT = ["student_id", "_spread"]
_DAY_COLUMNS = ["student_id", "site_id", "school_date", "academic_year", "is_present", "is_tardy"]


def _counts(classes: list[str]) -> list[Column]:
    preds = attendance_classes()
    return [F.count(F.lit(1)).cast("long").alias("n")] + [
        F.count_if(preds[c]).cast("long").alias(c) for c in classes]


def _of_run_years(start: dt.date, end: dt.date) -> Column:
    """Rows labelled with an academic year of the run dates; sums never cross years."""
    return F.col("academic_year").between(academic_year_of(start), academic_year_of(end))


def period_partials(periods: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date,
                    run_calendar: RunCalendar | None = None) -> DataFrame:
    """Period rows that run dates from ``start`` to ``end`` need, reduced to class counts per student, site, date and year,
    with the date each contribution leaves the trailing window.

    They depend only on the period table and the calendar.
    """
    rc = run_calendar or RunCalendar(calendar, RunDates.one(end))
    needed = _of_run_years(start, end) | (F.col("school_date") >= F.lit(start))
    rows = periods.where((F.col("school_date") <= F.lit(end)) & needed & F.col("student_id").isNotNull())
    parts = (rows.groupBy("student_id", "site_id", "school_date", "academic_year")
             .agg(*_counts(PERIOD_CLASSES)))
    return with_window_end(parts, rc.mark(window_ends(calendar)),
                           rc.mark(site_window_bounds(calendar)))


def _of_student(rows: DataFrame) -> DataFrame:
    """Bring each student's rows to one task, where all later sums and joins by student run without another shuffle.

    Rows without a student have nothing to be summed or joined; ``_spread`` deals them out over many tasks and is 0 for others.
    """
    buckets = F.when(F.col("student_id").isNull(), NULL_KEY_BUCKETS).otherwise(1)
    return rows.withColumn("_spread", F.pmod(F.expr("xxhash64(*)"), buckets)).repartition(*_STUDENT)


def _running_totals(events: DataFrame, measures: list[str]) -> DataFrame:
    """Events with the sums of the measures over a student's year so far, all events of the same date and ``later`` included.

    ``change`` is 1 for an event that counts, -1 for one that leaves the window and 0 for one that reads the sums.
    """
    running = Window.partitionBy(*_STUDENT, "sum_year").orderBy("event_date", "later")

    def value(measure: str) -> Column:
        kind, counted = measure.split("_", 1)
        return F.col(counted) * (F.col("change") if kind.endswith("w") else F.greatest("change", F.lit(0)))

    return events.select("*", *[F.sum(value(m)).over(running).alias(m) for m in measures])


def period_metrics(parts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Class counts and rates of every student and date in [start, end] with period rows, from ``period_partials``.

    Like the partials, they don't depend on the table or on how run dates are cut into chunks.
    """
    changes = F.when(F.col("window_end") <= F.lit(end), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    events = _of_student(parts).select("*", F.explode(changes).alias("change")).select(
        *_STUDENT, "school_date", "change", "n", *PERIOD_CLASSES, F.col("academic_year").alias("sum_year"),
        F.when(F.col("change") == 1, F.col("school_date")).otherwise(F.col("window_end")).alias("event_date"),
        F.lit(False).alias("later"))
    summed = _running_totals(events, _PER_YTD + _PER_WIN)
    # Rates are those of the date's own year, and unknown if no row of the date carries it.
    own_year = F.col("sum_year") == academic_year("school_date")
    per_day = (summed.where((F.col("change") == 1) & F.col("school_date").between(F.lit(start), F.lit(end)))
               .groupBy(*_STUDENT, "school_date")
               .agg(*[F.sum(c).alias(f"t_{c}") for c in ["n", *PERIOD_CLASSES]],
                    *[F.max(F.when(own_year, F.col(m))).alias(m) for m in _PER_YTD + _PER_WIN]))
    return per_day.select(
        *_STUDENT, "school_date",
        F.col("t_n").alias("num_periods_today"),
        *[F.col(f"t_{c}").alias(f"num_periods_{c}_today") for c in PERIOD_CLASSES],
        *[rounded_percent(f"py_{c}", "py_n").alias(f"pct_periods_{c}_ytd") for c in RATE_CLASSES],
        *[rounded_percent(f"pw_{c}", "pw_n").alias(f"pct_periods_{c}_prior_5_school_days") for c in RATE_CLASSES])


def _with_day_rates(base: DataFrame, stored: DataFrame, rc: RunCalendar, end: dt.date) -> DataFrame:
    """Base rows with the day rates of their student, which build on ``stored`` rows and on base rows of earlier dates."""
    row = F.struct(*[c for c in base.columns if c not in ("student_id", "school_date")]).alias("row")
    rows = base.select(*_DAY_COLUMNS, row)
    stored = stored.where(F.col("student_id").isNotNull()).select(
        *_DAY_COLUMNS, F.lit(None).cast(rows.schema["row"].dataType).alias("row"))
    rows = _of_student(with_window_end(rows.unionByName(stored), rc.mark(window_ends(rc.calendar)),
                                       rc.mark(site_window_bounds(rc.calendar))))

    first = F.when(F.col("row").isNull(), _COUNT).otherwise(_READ)
    last = F.when(F.col("student_id").isNull(), _READ).when(F.col("window_end") <= F.lit(end), _LEAVE).otherwise(_COUNT)
    step, classes = F.col("step"), attendance_classes()
    events = rows.select("*", F.explode(F.sequence(first, last)).alias("step")).select(
        *_STUDENT, "school_date", F.when(step == _READ, F.col("row")).alias("row"), F.lit(1).alias("n"),
        *[F.when(classes[c], 1).otherwise(0).alias(c) for c in DAY_CLASSES],
        F.when(step == _READ, 0).when(step == _COUNT, 1).otherwise(-1).alias("change"),
        F.when(step == _READ, academic_year("school_date")).otherwise(F.col("academic_year")).alias("sum_year"),
        F.when(step == _LEAVE, F.col("window_end")).otherwise(F.col("school_date")).alias("event_date"),
        (step == _COUNT).alias("later"))
    totals = _running_totals(events, _DAY_YTD + _DAY_WIN).where(F.col("change") == 0).select(
        *_STUDENT, "school_date", "row.*", "n", *DAY_CLASSES, *_DAY_YTD, *_DAY_WIN)
    # The date's own rows count in the rates of their state.
    own = Window.partitionBy(*_STUDENT, "school_date", "state")
    totals = totals.select(*base.columns, "_spread", *[
        (F.col(m) + F.sum(m.split("_", 1)[1]).over(own)).alias(m) for m in _DAY_YTD + _DAY_WIN])

    def rate(prefix: str, cls: str) -> Column:
        return F.when(F.col("student_id").isNotNull(), rounded_percent(f"{prefix}_{cls}", f"{prefix}_n"))

    return totals.select(
        *base.columns, "_spread",
        rate("dy", "present").alias("pct_days_present_ytd"),
        rate("dy", "present_tardy").alias("pct_days_tardy_ytd"),
        rate("dw", "present").alias("pct_days_present_prior_5_school_days"),
        rate("dw", "present_tardy").alias("pct_days_tardy_prior_5_school_days"))


def attendance_for_dates(inputs: AttendanceInputs, run_dates: DataFrame,
                         start: dt.date, end: dt.date,
                         states: tuple[str, ...] = FED_STATES,
                         periods: DataFrame | None = None) -> DataFrame:
    """The 34-column snapshot of every run date in ``run_dates`` (column ``run_date``).

    ``inputs.history`` holds the stored base rows; stored rows of the run
    dates themselves are treated as replaced. Each run date's rows carry the
    run date as ``as_of``. Equals loading the run dates in ascending order.
    ``periods`` are the ``period_metrics`` of a range around the run dates, if they exist already.
    """
    dates = RunDates.table(run_dates, start, end)
    rc = RunCalendar(inputs.calendar, dates)
    base = daily_base(inputs, dates, as_of=None, states=states, run_calendar=rc)

    run_set = dates.frame
    stored = inputs.history.where((F.col("school_date") <= F.lit(end)) & _of_run_years(start, end))
    kept = stored.join(run_set, stored["school_date"] == run_set["run_date"], "left_anti")
    with_days = _with_day_rates(base, kept, rc, end)
    if periods is None:
        periods = period_metrics(period_partials(inputs.periods, inputs.calendar, start, end, rc), start, end)
    else:
        periods = periods.where(F.col("school_date").between(F.lit(start), F.lit(end))).repartition(*_STUDENT)
    return with_days.join(periods, [*_STUDENT, "school_date"], "left").select(*schemas.HISTORY_COLUMNS)


def run_dates_between(spark: SparkSession, terms: DataFrame, start: dt.date, end: dt.date,
                      skip_weekdays: tuple[int, ...] = WEEKEND) -> DataFrame:
    """Every date in [start, end] inside a school-year span and not on a skipped weekday."""
    span = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
        .alias("run_date"))
    return skip_days(school_year_dates(span, terms), skip_weekdays)


def _progress_path(table: str) -> str:
    return f"{table.rstrip('/')}/{PROGRESS_FOLDER}"


def completed_dates(spark: SparkSession, table: str, start: dt.date, end: dt.date) -> set:
    """Run dates of the unfinished backfill of [start, end] whose rows are fully written."""
    path = _progress_path(table)
    if not hist.table_exists(spark, path):
        return set()
    log = (spark.read.schema(_PROGRESS_SCHEMA).parquet(path)
           .where((F.col("range_start") == F.lit(start)) & (F.col("range_end") == F.lit(end)))
           .collect())
    finished = [r.recorded_at for r in log if r.event == "finished"]
    since = max(finished) if finished else None
    return {r.run_date for r in log
            if r.event == "done" and (since is None or r.recorded_at > since)}


_PROGRESS_SCHEMA = ("range_start date, range_end date, run_date date, event string, "
                    "recorded_at timestamp")


def _record(spark: SparkSession, table: str, start: dt.date, end: dt.date,
            dates: list, event: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(start, end, d, event, now) for d in dates] or [(start, end, None, event, now)]
    (spark.createDataFrame(rows, _PROGRESS_SCHEMA).coalesce(1)
     .write.mode("append").parquet(_progress_path(table)))


def _replace_dates(spark: SparkSession, inputs: AttendanceInputs, table: str, dates: list[dt.date],
                   states: tuple[str, ...] = FED_STATES, periods: DataFrame | None = None,
                   as_of: dt.date | None = None) -> None:
    """Replace the rows of ascending run dates, all at once.

    Rows are stamped with ``as_of``, or with their own date.
    """
    stored = hist.read_history_base(spark, table)
    rows = attendance_for_dates(inputs.with_history(stored), date_table(spark, dates), dates[0], dates[-1], states, periods)
    if as_of is not None:
        rows = rows.withColumn("as_of", F.lit(as_of))
    # All is dealt out by student already, which is enough to join by student and date.
    with setting(spark, ALL_JOIN_KEYS, "false"), setting(spark, SHUFFLE_CLEANUP, "true"):
        hist.replace_days(spark, rows, table, dates)


def load_ready_dates(spark: SparkSession, inputs: AttendanceInputs, table: str, start: dt.date, end: dt.date,
                     skip_weekdays: tuple[int, ...] = WEEKEND, as_of: dt.date | None = None) -> dict[dt.date, list[int]]:
    """Load the run dates in [start, end] whose schools have all sent class periods.

    Other dates keep their stored rows. Returns each of those with the schools
    it waits for. Rows are stamped with ``as_of``, or with their own date.
    """
    hist.create_history_table(spark, table)
    dates = sorted(row.run_date for row in
                   run_dates_between(spark, inputs.terms, start, end, skip_weekdays).collect())
    if not dates:
        return {}
    missing = sites_without_periods(inputs, RunDates.table(date_table(spark, dates), dates[0], dates[-1]))
    waiting: dict[dt.date, list[int]] = {}
    for row in missing.orderBy("school_date", "site_id").collect():  # at most one row per school and date
        waiting.setdefault(row.school_date, []).append(row.site_id)
    if ready := [day for day in dates if day not in waiting]:
        _replace_dates(spark, inputs, table, ready, as_of=as_of)
    return waiting


def backfill(spark: SparkSession, inputs: AttendanceInputs, table: str,
             start: dt.date, end: dt.date, dates_per_write: int | None = None,
             states: tuple[str, ...] = FED_STATES,
             skip_weekdays: tuple[int, ...] = WEEKEND,
             view_name: str | None = hist.LATEST_VIEW,
             on_written: Callable[[list], None] | None = None) -> list:
    """Load every run date in [start, end] into the table at ``table``.

    Dates outside the school year or on a skipped weekday are left alone.
    Run dates are written in ascending chunks of ``dates_per_write`` (all at
    once by default); after each chunk is in place its dates are recorded as
    done, so a restart with the same arguments resumes after them. Returns
    the run dates written by this call.
    """
    hist.create_history_table(spark, table)
    eligible = sorted(r.run_date for r in
                      run_dates_between(spark, inputs.terms, start, end, skip_weekdays).collect())
    done = completed_dates(spark, table, start, end)
    todo = [d for d in eligible if d not in done]
    size = dates_per_write or max(len(todo), 1)
    written = []
    shared: list[str] = []
    periods = None
    try:
        if len(todo) > size:
            # Several chunks: class periods are counted and summed once for the whole range.
            parts = materialise(spark, period_partials(inputs.periods, inputs.calendar, todo[0], todo[-1]),
                                "backfill-period-parts", shared)
            periods = materialise(spark, period_metrics(parts, todo[0], todo[-1]), "backfill-periods", shared)
        for i in range(0, len(todo), size):
            chunk = todo[i:i + size]
            _replace_dates(spark, inputs, table, chunk, states, periods)
            _record(spark, table, start, end, chunk, "done")
            written.extend(chunk)
            if on_written is not None:
                on_written(chunk)
    finally:
        remove_made(spark, shared)
    _record(spark, table, start, end, [], "finished")
    if view_name:
        hist.publish_view(spark, table, view_name)
    return written
