"""Attendance operators: DataFrame functions over the input tables."""
