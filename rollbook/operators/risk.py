"""Next-school-day absence risk: features from stored days and periods, and a logistic model.

Each training example is a student's school day: how present and punctual
they were that day, over their last five stored days and over the year so
far, how many of the day's class periods they missed, and which weekday the
next school day falls on. The label is whether they were absent (present in
under half of their rows) on their next stored day. Features are window
aggregates per student over day-level rows (one per student and date, so a
window holds at most the student's school days), and the model is trained
with Spark ML, so every step is distributed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.calendar import school_days
from rollbook.operators.joins import checked_broadcast
from rollbook.session import work_area

FEATURES = ["present_today", "tardy_today", "present_last5", "tardy_last5", "present_ytd",
            "absent_periods_today"]


def student_days(history: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per student and stored school date with that day's shares."""
    days = (history.where(F.col("student_id").isNotNull())
            .groupBy("student_id", "school_date", "academic_year")
            .agg(F.avg(F.col("is_present").cast("double")).alias("present_today"),
                 F.avg((F.col("is_present") & F.col("is_tardy")).cast("double"))
                 .alias("tardy_today")))
    period_days = (periods.where(F.col("student_id").isNotNull())
                   .groupBy("student_id", "school_date")
                   .agg(F.avg((~F.col("is_present")).cast("double"))
                        .alias("absent_periods_today")))
    return days.join(period_days, ["student_id", "school_date"], "left")


def features(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Feature rows per student and date, with the next stored day's absence as the label."""
    days = student_days(history, periods)
    ordered = Window.partitionBy("student_id").orderBy("school_date")
    last5 = ordered.rowsBetween(-4, Window.currentRow)
    year = (Window.partitionBy("student_id", "academic_year").orderBy("school_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_present = F.lead("present_today").over(ordered)
    next_day = F.lead("school_date").over(ordered)
    out = days.select(
        "student_id", "school_date",
        "present_today", "tardy_today",
        F.avg("present_today").over(last5).alias("present_last5"),
        F.avg("tardy_today").over(last5).alias("tardy_last5"),
        F.avg("present_today").over(year).alias("present_ytd"),
        "absent_periods_today",
        F.weekday(next_day).alias("next_weekday"),
        F.when(next_present.isNotNull(), (next_present < 0.5).cast("double")).alias("label"))
    return out.na.fill(0.5, FEATURES).na.fill(0, ["next_weekday"])


def _pipeline() -> Pipeline:
    weekday = OneHotEncoder(inputCols=["next_weekday"], outputCols=["next_weekday_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*FEATURES, "next_weekday_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label",
                               probabilityCol="probability", maxIter=50, regParam=0.01)
    return Pipeline(stages=[weekday, assembler, model])


@dataclass
class RiskModel:
    model: PipelineModel
    held_out_auc: float | None


def train(rows: DataFrame, split: dt.date, evaluate: bool = False) -> RiskModel:
    """Fit on feature rows dated before ``split``; with ``evaluate``, report the AUC on those from ``split`` on."""
    rows = rows.where(F.col("label").isNotNull())
    fitted = _pipeline().fit(rows.where(F.col("school_date") < F.lit(split)))
    # A fresh fit keeps its training summary and with it the session, which can't be sent to tasks once
    # the session has observed a query. The stored model has neither.
    path = work_area(rows.sparkSession, "risk-model")
    fitted.write().save(path)
    fitted = PipelineModel.load(path)
    auc = None
    if evaluate:
        scored = fitted.transform(rows.where(F.col("school_date") >= F.lit(split)))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return RiskModel(fitted, auc)


def score(model: RiskModel, rows: DataFrame, enrolled: DataFrame, calendar: DataFrame, day: dt.date) -> DataFrame:
    """Each enrolled student's risk of being absent on the first school day after ``day`` of their school.

    ``enrolled`` has (student_id, site_id). Students are scored by their latest
    feature row up to ``day``, or by neutral features if they have none. With
    several schools the earliest next school day counts; it is NULL, and taken
    as a Monday, when the calendar holds none.
    """
    following = (school_days(calendar).where(F.col("calendar_date") > F.lit(day))
                 .groupBy("site_id").agg(F.min("calendar_date").alias("next_school_day")))
    students = (enrolled.where(F.col("student_id").isNotNull()).join(checked_broadcast(following), "site_id", "left")
                .groupBy("student_id").agg(F.min("next_school_day").alias("next_school_day")))
    latest = (rows.where(F.col("school_date") <= F.lit(day)).groupBy("student_id")
              .agg(F.max_by(F.struct(*FEATURES), "school_date").alias("latest")))
    known = (students.join(latest, "student_id", "left").select("student_id", "next_school_day", "latest.*")
             .na.fill(0.5, FEATURES)
             .withColumn("next_weekday", F.coalesce(F.weekday("next_school_day"), F.lit(0))))
    return model.model.transform(known).select("student_id", "next_school_day",
                                               F.element_at(_to_array("probability"), 2).alias("absence_risk"))


def _to_array(column: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(column))
