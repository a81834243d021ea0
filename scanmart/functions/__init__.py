"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs), so
they run inside whole-stage code generation on the executors."""

from scanmart.functions.json import json_text, json_number_text, rounded_eloc
from scanmart.functions.time import (
    utc_text,
    whole_hours_between,
    week_start_sunday,
    calendar_age,
    seconds_between,
    hours_between,
)
from scanmart.functions.labels import subscription_label, tenure_days_text, tenure_months_text

__all__ = [
    "json_text",
    "json_number_text",
    "rounded_eloc",
    "utc_text",
    "whole_hours_between",
    "week_start_sunday",
    "calendar_age",
    "seconds_between",
    "hours_between",
    "subscription_label",
    "tenure_days_text",
    "tenure_months_text",
]
