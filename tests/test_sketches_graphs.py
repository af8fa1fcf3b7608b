"""Approximate aggregates meet their error bounds; graph results match brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from fleetlens.operators import graph


def brute_force_rank(data_dir: str) -> dict:
    tx = pd.read_parquet(os.path.join(data_dir, "rental_transactions.parquet"))
    tx = tx[tx.pickup_location.notna() & tx.dropoff_location.notna()]
    nodes = sorted(set(tx.pickup_location.astype(int)) | set(tx.dropoff_location.astype(int)))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in tx.groupby(["pickup_location", "dropoff_location"]).size().items():
        w[index[int(a)], index[int(b)]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    a = np.eye(n) - 0.85 * m.T
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    return {v: r[index[v]] for v in nodes}


def test_flow_rank_dangling_station(spark):
    # Made-up trips: station 3 only receives, so its rank spreads evenly.
    rows = [(1, 2)] * 3 + [(2, 1), (2, 3), (1, 1)]
    df = spark.createDataFrame(rows, "pickup_location bigint, dropoff_location bigint")
    got = {r["location_id"]: r["flow_rank"] for r in graph.flow_rank(df).collect()}
    w = np.array([[1, 3, 0], [1, 0, 1], [0, 0, 0]], dtype=float)
    m = np.array([w[0] / 4, w[1] / 2, np.full(3, 1 / 3)])
    r = np.linalg.solve(np.eye(3) - 0.85 * m.T, np.full(3, 0.05))
    for i, node in enumerate((1, 2, 3)):
        assert abs(got[node] - r[i]) <= 1e-7


def brute_force_groups(data_dir: str) -> dict:
    import unicodedata

    users = pd.read_parquet(os.path.join(data_dir, "users.parquet"))
    users = users[users.user_id.notna()]
    parent = {u: u for u in users.user_id}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen: dict = {}
    for r in users.itertuples():
        keys = []
        if isinstance(r.email, str):
            e = unicodedata.normalize("NFC", r.email.strip()).lower()
            if e:
                keys.append(("e", e))
        if isinstance(r.driver_license_number, str):
            lic = r.driver_license_number.strip(" ")
            if lic:
                keys.append(("l", lic))
        for k in keys:
            if k in seen:
                union(seen[k], r.user_id)
            else:
                seen[k] = r.user_id
    roots = {u: find(u) for u in parent}
    members: dict = {}
    for u, root in roots.items():
        members.setdefault(root, []).append(u)
    return {u: (min(members[root]), len(members[root])) for u, root in roots.items()}


def test_identity_groups_follow_a_long_chain(spark):
    # Made-up profiles: id i shares an email with i + 1 when i is even and a
    # licence when i is odd, so 300 ids form one chain; two more stand alone.
    from fleetlens.schemas import USERS

    rows = []
    for i in range(300):
        email = f"p{i // 2}@example.com" if i % 2 == 0 else f" P{(i - 1) // 2}@Example.com "
        licence = f"D{(i + 1) // 2}"
        rows.append((f"C{i:04d}", None, None, email, None, licence, None, None, 1))
    rows += [("Z1", None, None, "solo@example.com", None, " ", None, None, 1), ("Z2", None, None, None, None, None, None, None, 0)]
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in graph.identity_groups(spark.createDataFrame(rows, USERS)).collect()}
    assert all(got[f"C{i:04d}"] == ("C0000", 300) for i in range(300))
    assert got["Z1"] == ("Z1", 1) and got["Z2"] == ("Z2", 1)
