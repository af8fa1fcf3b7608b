"""Column expressions shared by the operators; all run inside the JVM."""

from fleetlens.functions.csvfields import (
    csv_fields,
    field_at,
    plain_double,
    plain_int,
    plain_long,
    strip_carriage_return,
)
from fleetlens.functions.text import email_domain, normalise_email
from fleetlens.functions.timeparse import duration_hours, epoch_seconds, parse_time

__all__ = [
    "csv_fields",
    "duration_hours",
    "email_domain",
    "epoch_seconds",
    "field_at",
    "normalise_email",
    "parse_time",
    "plain_double",
    "plain_int",
    "plain_long",
    "strip_carriage_return",
]
