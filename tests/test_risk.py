"""Absence-risk features on made-up rows, and held-out accuracy on the dirty table set."""

import datetime as dt

from rollbook import schemas
from rollbook.operators import risk
from rollbook.sources.tables import load_inputs


def test_features_on_a_made_up_student(spark):
    days = [dt.date(2024, 9, d) for d in (2, 3, 4, 5, 6, 9)]
    present = [True, False, True, None, True, False]
    history = spark.createDataFrame(
        [(d, d, 1, 2, p, None, None, False, True, 2025, True, False)
         for d, p in zip(days, present)], schemas.HISTORY_BASE)
    periods = spark.createDataFrame([], schemas.PERIOD_ATTENDANCE)
    rows = {r.school_date: r for r in risk.features(history, periods).collect()}
    assert rows[days[0]].label == 1.0 and rows[days[1]].label == 0.0
    assert rows[days[2]].label is None          # next day has no known presence
    assert rows[days[-1]].label is None         # no next stored day
    assert rows[days[4]].present_last5 == 0.75  # three present of the four known days
    assert rows[days[4]].next_weekday == 0      # the next stored day is a Monday


def test_model_beats_chance_on_held_out_days(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    model = risk.train(risk.features(inputs.history, inputs.periods), dt.date(2024, 10, 15), evaluate=True)
    assert model.held_out_auc is not None and model.held_out_auc > 0.55


def test_every_enrolled_student_is_scored_for_their_next_school_day(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    rows = risk.features(inputs.history, inputs.periods)
    friday, holiday, tuesday = dt.date(2024, 11, 15), dt.date(2024, 11, 18), dt.date(2024, 11, 19)
    calendar = spark.createDataFrame([(2, holiday, False), (2, tuesday, True), (3, holiday, True)],
                                     "site_id long, calendar_date date, is_school_day boolean")
    enrolled = spark.createDataFrame([(-1, 2), (-1, 2), (-2, 3), (-3, 4), (None, 2)], "student_id long, site_id long")
    scored = risk.score(risk.train(rows, dt.date(2024, 10, 15)), rows, enrolled, calendar, friday).collect()
    assert {r.student_id: r.next_school_day for r in scored} == {-1: tuesday, -2: holiday, -3: None}
    assert len(scored) == 3 and all(0 <= r.absence_risk <= 1 for r in scored)
