"""Splitting and typing of delivered CSV lines as column expressions.

A line is split on commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside becomes one. Empty fields are NULL.
Numbers must be plain: an integer column accepts only optional sign and
digits, a double column also a decimal point, so ``1.0`` is not an integer
and ``12,50`` or ``oops`` are not numbers. Non-conforming values are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each behind a comma: a fully quoted field (only if a comma or the end
# follows its closing quote) or a run of non-comma characters. Possessive
# quantifiers keep long lines from backtracking.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
_QUOTED = r'^"[\s\S]*"$'

PLAIN_INTEGER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    value = F.when(
        (F.length(field) >= 2) & field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def csv_fields(line: Column) -> Column:
    """Array of field values (NULL for empty fields) of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def field_at(fields: Column, position: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(position + 1))


def plain_long(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def plain_int(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def plain_double(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
