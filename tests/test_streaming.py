"""Streaming jobs reach the same final state as a delivery-by-delivery simulation."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
import os
import re

import duckdb
import pandas as pd
import pytest

from fleetlens.operators.prepare import TIME_PARSE_SQL
from fleetlens.schemas import RAW_DROPS, RENTALS
from fleetlens.streaming import replay

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def _typed(value, kind):
    if value is None:
        return None
    if kind == "bigint":
        return int(value) if INT.fullmatch(value) else None
    if kind == "double":
        return float(value) if DEC.fullmatch(value) else None
    return value


def expected_ingest(sf_dir: str) -> pd.DataFrame:
    drops = pd.read_parquet(os.path.join(sf_dir, "raw_drops.parquet"))
    drops = drops[drops.dataset == "rental_transactions"]
    order = drops.groupby("drop_id").received_at.min().reset_index().sort_values(["received_at", "drop_id"])
    seen, rows = set(), []
    for d in order.drop_id:
        lines = drops[drops.drop_id == d].sort_values("line_no")
        name = lines.file_name.iloc[0]
        if name in seen:
            continue
        seen.add(name)
        for r in lines.itertuples():
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_no <= 1 or text == "":
                continue
            fields = [f if f != "" else None for f in next(csv.reader([text], strict=False))]
            values = [
                _typed(fields[i] if i < len(fields) else None, f.dataType.simpleString())
                for i, f in enumerate(RENTALS.fields)
            ]
            rows.append((int(r.drop_id), r.received_at, r.file_name, int(r.line_no), *values))
    columns = ["drop_id", "received_at", "file_name", "line_no"] + [f.name for f in RENTALS.fields]
    frame = pd.DataFrame(rows, columns=columns)
    frame["received_at"] = pd.to_datetime(frame["received_at"], utc=True).dt.tz_localize(None)
    return frame


def with_start(frame: pd.DataFrame) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("ingested", frame)
    return con.execute(
        f"SELECT *, {TIME_PARSE_SQL.format(c='rental_start_time')} AS start FROM ingested"
    ).df()


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(frame) -> list:
    return sorted(
        (tuple(norm(v) for v in r) for r in frame.itertuples(index=False)),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def spark_rows(df) -> list:
    return sorted(
        (tuple(norm(v) for v in r) for r in df.collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (int, float)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)


def test_ingest_matches_simulation(spark, small_dir):
    expected = expected_ingest(small_dir)
    got = replay.stream_rental_ingest(spark, small_dir)
    assert_close(spark_rows(got), rows_of(expected))


def test_daily_revenue_matches_simulation(spark, small_dir):
    frame = with_start(expected_ingest(small_dir))
    frame["rental_date"] = pd.to_datetime(frame["start"]).dt.date
    grouped = frame.groupby("rental_date", dropna=False).agg(
        total_transactions=("line_no", "size"), total_revenue=("total_amount", lambda s: s.sum(min_count=1))
    ).reset_index()
    got = replay.stream_daily_revenue(spark, small_dir)
    assert_close(spark_rows(got), rows_of(grouped))


def test_first_arrival_matches_simulation(spark, small_dir):
    frame = expected_ingest(small_dir)
    frame = frame[frame.rental_id.notna()].sort_values(["received_at", "drop_id", "line_no"])
    first = frame.groupby("rental_id", sort=False).head(1)
    columns = ["rental_id", "received_at", "drop_id", "line_no", "user_id", "vehicle_id",
               "rental_start_time", "rental_end_time", "pickup_location", "dropoff_location", "total_amount"]
    got = replay.stream_first_arrival_dedup(spark, small_dir)
    assert_close(spark_rows(got), rows_of(first[columns]))


def test_hourly_windows_match_simulation(spark, small_dir):
    frame = with_start(expected_ingest(small_dir))
    frame = frame[frame.start.notna()]
    frame["start"] = pd.to_datetime(frame["start"])
    order = frame.groupby("drop_id").received_at.min().reset_index().sort_values(["received_at", "drop_id"])
    latest, kept = None, []
    for d in order.drop_id:
        part = frame[frame.drop_id == d]
        ok = part.pickup_location.notna()
        if latest is not None:
            ok &= part.start >= latest - pd.Timedelta(hours=48)
        kept.append(part[ok])
        top = part.start.max()
        latest = top if latest is None else max(latest, top)
    accepted = pd.concat(kept)
    accepted["window_start"] = accepted.start.dt.floor("h")
    grouped = accepted.groupby(["pickup_location", "window_start"]).agg(
        rentals=("line_no", "size"), total_revenue=("total_amount", lambda s: s.sum(min_count=1))
    ).reset_index()
    grouped["window_end"] = grouped.window_start + pd.Timedelta(hours=1)
    grouped = grouped[["pickup_location", "window_start", "window_end", "rentals", "total_revenue"]]
    got = replay.stream_hourly_pickup_windows(spark, small_dir)
    assert_close(spark_rows(got), rows_of(grouped))


def test_sessions_match_simulation(spark, small_dir):
    frame = with_start(expected_ingest(small_dir))
    frame = frame[frame.start.notna() & frame.user_id.notna()].copy()
    frame["start"] = pd.to_datetime(frame["start"])
    out = []
    for user, g in frame.sort_values("start").groupby("user_id"):
        current = None
        for r in g.itertuples():
            if current is None or r.start >= current["last"] + pd.Timedelta(hours=24):
                if current:
                    out.append(current)
                current = {"user_id": user, "first": r.start, "last": r.start, "n": 0, "amounts": []}
            current["last"] = r.start
            current["n"] += 1
            if r.total_amount is not None and not pd.isna(r.total_amount):
                current["amounts"].append(r.total_amount)
        out.append(current)
    expected = [
        (s["user_id"], s["first"].to_pydatetime(), (s["last"] + pd.Timedelta(hours=24)).to_pydatetime(),
         s["n"], sum(s["amounts"]) if s["amounts"] else None)
        for s in out
    ]
    expected.sort(key=lambda t: tuple((x is None, str(x)) for x in t))
    got = replay.stream_user_sessions(spark, small_dir)
    assert_close(spark_rows(got), expected)


def expected_positions(small_dir):
    frame = duckdb.connect()
    frame.execute("SET TimeZone='UTC'")
    frame.register("ingested", expected_ingest(small_dir))
    return frame.execute(
        f"""SELECT vehicle_id, dropoff_location, returned_at, rental_id, received_at
        FROM (SELECT *, {TIME_PARSE_SQL.format(c='rental_end_time')} AS returned_at FROM ingested)
        WHERE vehicle_id IS NOT NULL AND dropoff_location IS NOT NULL AND returned_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY returned_at DESC, received_at DESC, drop_id DESC, line_no DESC) = 1"""
    ).df()


def backlog(spark):
    """Forty small deliveries, every fifth a repeat of the file before; rentals recur and arrive late. All made up for the test."""
    rows = []
    for drop in range(1, 41):
        arrived = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * drop)
        name = f"rentals_{drop - 1 if drop % 5 == 0 else drop}.csv"
        lines = ["header"]
        for k in range(6):
            start = arrived - dt.timedelta(hours=(drop * 13 + k * 29) % 90)
            lines.append(f"r{(drop * 5 + k) % 90},u{k % 4},v{(drop + k) % 7},{start},{start + dt.timedelta(hours=2)},{k % 3},{drop % 3},{drop}.{k}5")
        rows += [(len(rows) + i, drop, "rental_transactions", name, arrived, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_DROPS)


BACKLOG_JOBS = [
    ("ingest_rentals", "_ingest_checkpoint"),
    ("daily_revenue", "_daily_checkpoint"),
    ("first_arrivals", "_first_checkpoint"),
    ("fleet_position", "_position_checkpoint"),
    ("hourly_pickup_windows", "_hourly_checkpoint"),
    ("user_sessions", "_sessions_checkpoint"),
]
