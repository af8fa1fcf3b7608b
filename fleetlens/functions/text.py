"""Normalisation of contact fields for matching and masking."""

from __future__ import annotations

import sys


import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Code in this module runs inside Python workers; ship it by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Surrounding white space in the Unicode sense, not only ASCII blanks.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def normalise_email(email: Column) -> Column:
    """Trimmed of surrounding white space, Unicode NFC, lower case; NULL if empty.

    Spark SQL has no Unicode normalisation, so NFC runs in an Arrow-batched
    pandas UDF; trimming and lower-casing stay in the JVM.
    """
    value = F.lower(_nfc(F.regexp_replace(email, _EDGE_SPACE, "")))
    return F.when(value != "", value)


def email_domain(email: Column) -> Column:
    """Part after the last '@', trimmed and lower-cased; NULL without an '@'."""
    domain = F.substring_index(email, "@", -1)
    return F.when(F.instr(email, "@") > 0, F.lower(F.trim(domain)))
