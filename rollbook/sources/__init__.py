"""Readers for the attendance inputs and the history table."""

from rollbook.sources.feeds import ingest_sis_feeds, read_feed, read_feeds
from rollbook.sources.tables import (
    AttendanceInputs,
    SchemaMismatch,
    load_inputs,
    read_table,
    scan_attendance_history,
    scan_enrolment_roster,
    scan_period_attendance,
    scan_school_calendar,
    scan_school_terms,
    table_path,
    validate_schema,
)

__all__ = [
    "AttendanceInputs",
    "SchemaMismatch",
    "ingest_sis_feeds",
    "load_inputs",
    "read_feed",
    "read_feeds",
    "read_table",
    "scan_attendance_history",
    "scan_enrolment_roster",
    "scan_period_attendance",
    "scan_school_calendar",
    "scan_school_terms",
    "table_path",
    "validate_schema",
]
