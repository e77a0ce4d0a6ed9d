"""Builds from each tenant's own location, and stored marks and snapshots that survive interrupted runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from usagelens import schemas
from usagelens.sources.history import load_snapshot, read_history
from usagelens.sources.tables import MissingColumnError, SharedSourceError

VISIT = "DashboardRestApi.get"
D, T = dt.date, dt.datetime


def _logs(spark, rows):
    full = [(i, org, at, VISIT, 1, 10, None, None, None, None, T(2025, 1, 1)) for i, org, at in rows]
    return spark.createDataFrame(full, schemas.LOGS)


def test_a_corrected_snapshot_of_the_same_day_replaces_the_first(spark, work_dir):
    path = os.path.join(work_dir, "history")
    for email in ("wrong", "right"):
        load_snapshot(spark.createDataFrame([("a", 1, email)], "org string, id long, email string"), path, D(2024, 1, 1))
    assert [tuple(r) for r in read_history(spark, path).select("email", "valid_to").collect()] == [("right", None)]
