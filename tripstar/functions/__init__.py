"""Column expressions shared by the jobs: labels, calendar parts, value
normalisation and conversion of drifted text files to the model's types."""

from tripstar.functions.calendar import calendar_parts, pickup_date, trip_minutes
from tripstar.functions.conform import conform_trip_text, reject_reason
from tripstar.functions.labels import label
from tripstar.functions.values import monthly_file_name, normalize_flag, normalized_double

__all__ = [
    "calendar_parts",
    "conform_trip_text",
    "label",
    "monthly_file_name",
    "normalize_flag",
    "normalized_double",
    "pickup_date",
    "reject_reason",
    "trip_minutes",
]
