"""When students were on a school's roll, and the classes they skip while at school."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import academic_year
from rollbook.operators.calendar import school_days
from rollbook.operators.joins import checked_broadcast


def with_known_students(roster: DataFrame) -> DataFrame:
    """Roster rows (student_id, site_id, school_date), where a missing student is named by the feed id.

    A row without a student belongs to the one student whom other rows with its
    feed id name. Without such a student, or with several, it is left out.
    """
    named = roster.where("student_id IS NOT NULL")
    owners = named.where("sis_student_id IS NOT NULL").groupBy("sis_student_id").agg(
        F.min("student_id").alias("student_id"), F.max("student_id").alias("other"))
    owners = owners.where("student_id = other").drop("other")
    columns = ["student_id", "site_id", "school_date"]
    unnamed = roster.where("student_id IS NULL AND sis_student_id IS NOT NULL").drop("student_id")
    return named.select(columns).unionByName(unnamed.join(owners, "sis_student_id").select(columns))


def enrolment_spells(roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each unbroken time of a student on a school's roll.

    A spell ends when the student is missing from the roll on one of the
    school's own school days, so weekends, holidays and summers don't end one.
    """
    student = ["student_id", "site_id"]
    days = with_known_students(roster).distinct()
    opened = school_days(calendar).select("site_id", F.col("calendar_date").alias("school_date"), F.lit(1).alias("opened"))
    known = roster.select("site_id", "school_date").distinct().join(opened, ["site_id", "school_date"], "full")
    so_far = Window.partitionBy("site_id").orderBy("school_date")
    known = known.withColumn("school_days", F.sum(F.coalesce("opened", F.lit(0))).over(so_far))
    days = days.join(checked_broadcast(known), ["site_id", "school_date"])
    before = F.lag("school_days").over(Window.partitionBy(*student).orderBy("school_date"))
    missed = F.col("school_days") - F.coalesce("opened", F.lit(0)) - before
    days = days.withColumn("starts", F.coalesce(missed > 0, F.lit(True)).cast("int"))
    days = days.withColumn("spell", F.sum("starts").over(Window.partitionBy(*student).orderBy("school_date")))
    latest = roster.agg(F.max("school_date")).first()[0]
    spells = days.groupBy(*student, "spell").agg(
        F.min("school_date").alias("first_date"), F.max("school_date").alias("last_date"), F.count("*").alias("n_days"))
    return spells.select(*student, "first_date", "last_date", "n_days", (F.col("last_date") == F.lit(latest)).alias("is_current"))


def skipped_classes(periods: DataFrame) -> DataFrame:
    """Periods that students skip on days on which they attend others, by student, academic year and period.

    A period is attended if any of its rows says so, at any school. Otherwise it
    is skipped if it was missed without excuse and no row excuses it. Rows are
    shuffled once, by student, which serves every later step.
    """
    slot = ["student_id", "school_date", "period_order"]
    known = periods.where(" AND ".join(f"{name} IS NOT NULL" for name in slot)).repartition("student_id")

    def some(condition: str):
        return F.coalesce(F.bool_or(F.expr(condition)), F.lit(False))

    slots = known.groupBy(*slot).agg(
        some("is_present").alias("attended"), some("NOT is_present AND NOT is_excused").alias("unexcused"),
        some("NOT is_present AND is_excused").alias("excused"))
    slots = slots.withColumn("skipped", F.expr("NOT attended AND unexcused AND NOT excused"))
    here = F.bool_or("attended").over(Window.partitionBy("student_id", "school_date"))
    slots = slots.withColumn("here", here).where("here AND (attended OR skipped)")
    found = slots.groupBy("student_id", academic_year("school_date").alias("academic_year"), "period_order").agg(
        F.count_if("attended").alias("n_attended"), F.count_if("skipped").alias("n_skipped"),
        F.max(F.when(F.col("skipped"), F.col("school_date"))).alias("last_skipped"))
    return found.where("n_skipped > 0")
