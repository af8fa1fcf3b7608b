"""Landing-log parsing checked against a plain-Python reference on whole small tables."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest
from fleetlens.schemas import INPUT_SCHEMAS
from tests.oracle import assert_same_rows, spark_rows

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def split_line(text: str) -> list:
    fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=False))
    return [f if f != "" else None for f in fields]


def typed(value, dtype: str):
    if value is None:
        return None
    if dtype in ("bigint", "int"):
        if not INT.fullmatch(value):
            return None
        number = int(value)
        limit = 2**63 if dtype == "bigint" else 2**31
        return number if -limit <= number < limit else None
    if dtype == "double":
        return float(value) if DEC.fullmatch(value) else None
    return value


def load_drops(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, "raw_drops.parquet"))


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def reference_ingest(drops: pd.DataFrame, dataset: str) -> list[tuple]:
    drops = drops[drops.dataset == dataset]
    deliveries = drops[["file_name", "drop_id", "received_at"]].drop_duplicates()
    latest = deliveries.sort_values(["received_at", "drop_id"]).groupby("file_name").tail(1)
    keep = set(zip(latest.file_name, latest.drop_id))
    schema = INPUT_SCHEMAS[dataset]
    rows = []
    for r in drops.itertuples():
        if (r.file_name, r.drop_id) not in keep or r.line_no <= 1:
            continue
        text = strip_cr(r.line)
        if text == "":
            continue
        fields = split_line(text)
        values = [
            typed(fields[i] if i < len(fields) else None, f.dataType.simpleString())
            for i, f in enumerate(schema.fields)
        ]
        rows.append((r.file_name, r.line_no, *values))
    return rows


def reference_header_check(drops: pd.DataFrame) -> list[tuple]:
    rows = []
    for drop_id, group in drops.groupby("drop_id"):
        first = group.iloc[0]
        header = group[group.line_no == 1].line
        declared = [f.name for f in INPUT_SCHEMAS[first.dataset].fields]
        status = "mismatch"
        if len(header):
            text = strip_cr(header.iloc[0])
            text = text[1:] if text.startswith("﻿") else text
            names = [n.strip(" ") for n in text.split(",")]
            low, low_declared = [n.lower() for n in names], [n.lower() for n in declared]
            if names == declared:
                status = "ok"
            elif low == low_declared:
                status = "case"
            elif sorted(low) == sorted(low_declared):
                status = "reordered"
        data = sum(1 for r in group.itertuples() if r.line_no > 1 and strip_cr(r.line) != "")
        rows.append((int(drop_id), first.file_name, first.dataset, status, data))
    return rows


def reference_malformed(drops: pd.DataFrame) -> list[tuple]:
    rows = []
    for r in drops.itertuples():
        text = strip_cr(r.line)
        if r.line_no <= 1 or text == "":
            continue
        fields = split_line(text)
        schema = INPUT_SCHEMAS[r.dataset]
        reason = None
        if len(fields) != len(schema.fields):
            reason = "field_count"
        else:
            for value, f in zip(fields, schema.fields):
                kind = f.dataType.simpleString()
                if kind in ("bigint", "int", "double") and value is not None:
                    if typed(value, kind) is None:
                        reason = "bad_number"
                        break
        if reason:
            rows.append((r.drop_id, r.file_name, r.line_no, r.dataset, reason, len(fields)))
    return rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_malformed_lines_match_reference(spark, small_dir, odd_dir, which):
    from fleetlens.sources import landing, tables

    data_dir = small_dir if which == "small" else odd_dir
    expected = reference_malformed(load_drops(data_dir))
    actual = landing.malformed_lines(tables.read_raw_drops(spark, data_dir))
    assert_same_rows(spark_rows(actual), expected)


def arrivals(drops: pd.DataFrame) -> dict:
    """When the latest delivery of each file came, and its number."""
    meta = drops[["file_name", "drop_id", "received_at"]].drop_duplicates()
    latest = meta.sort_values(["received_at", "drop_id"]).groupby("file_name").tail(1)
    return {r.file_name: (r.received_at, r.drop_id) for r in latest.itertuples()}


def start_of(text: str | None) -> dt.datetime | None:
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?", text.strip(" ")):
        return None
    try:
        time = dt.datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
