"""The attendance classes of a class period or school day.

A row is in a class only when the class predicate is TRUE; a NULL tested flag
keeps the row out. The predicates are three-valued ``Column`` expressions, so
``count_if`` over them counts exactly the rows in the class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attendance_classes(present: str = "is_present", tardy: str = "is_tardy",
                       excused: str = "is_excused",
                       unreconciled: str = "is_unreconciled_absence") -> dict[str, Column]:
    """The seven classes, keyed by name."""
    p, t, e, u = F.col(present), F.col(tardy), F.col(excused), F.col(unreconciled)
    return {
        "present": p,
        "present_tardy": p & t,
        "present_not_tardy": p & (t.isNull() | ~t),
        "absent": ~p,
        "absent_unreconciled": ~p & u,
        "absent_excused": ~p & e,
        "absent_unexcused": ~p & ~e,
    }


# The same predicates as SQL text over the standard flag names.
CLASS_CONDITIONS = {
    "present": "is_present",
    "present_tardy": "is_present AND is_tardy",
    "present_not_tardy": "is_present AND (is_tardy IS NULL OR NOT is_tardy)",
    "absent": "NOT is_present",
    "absent_unreconciled": "NOT is_present AND is_unreconciled_absence",
    "absent_excused": "NOT is_present AND is_excused",
    "absent_unexcused": "NOT is_present AND NOT is_excused",
}


def count_in_class(cls: str, within: str | None = None) -> Column:
    """count_if of a class, optionally within a further SQL condition, as a long."""
    cond = CLASS_CONDITIONS[cls] if within is None else f"({within}) AND ({CLASS_CONDITIONS[cls]})"
    return F.expr(f"CAST(count_if({cond}) AS BIGINT)")


# Classes counted for the run date's periods, in output order.
PERIOD_CLASSES = [
    "present",
    "present_tardy",
    "present_not_tardy",
    "absent",
    "absent_unreconciled",
    "absent_excused",
    "absent_unexcused",
]

# Classes with a period rate, in output order.
RATE_CLASSES = ["present", "present_tardy", "absent", "absent_excused", "absent_unexcused"]

# Classes with a day rate: present, and present but tardy.
DAY_CLASSES = ["present", "present_tardy"]
