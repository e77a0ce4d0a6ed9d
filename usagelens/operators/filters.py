"""Dashboard filters: row-level security, cube cells, the month filter and cross filters.

Filters are plain predicates or semi joins against small per-tenant tables, so Catalyst
pushes column predicates into the scan and a tenant filter prunes ``org=`` partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.reports import cell_filter, latest_months


def tenant_row_filter(df: DataFrame, org: str) -> DataFrame:
    """Row-level security: only the rows of tenant ``org`` (compared as text)."""
    return df.where(F.col("org") == F.lit(str(org)))


def select_filter(df: DataFrame, role: str | None = "All", dashboard: str | None = "All") -> DataFrame:
    """Single-choice role and dashboard filters picking one cube cell; exact text match."""
    return cell_filter(df, role, dashboard)


def latest_month_filter(df: DataFrame, month=None) -> DataFrame:
    """The month filter: a given month, or by default each tenant's newest month.

    The default is a semi join with the per-tenant maximum, one row per tenant.
    """
    if month is not None:
        return df.where(F.col("month_start_date") == F.lit(month).cast("date"))
    return df.join(F.broadcast(latest_months(df)), ["org", "month_start_date"], "left_semi").select(*df.columns)


def temporal_range_filter(
    df: DataFrame, column: str, start: datetime | str | None = None, end: datetime | str | None = None
) -> DataFrame:
    """Half-open time range ``start <= column < end``; an absent bound is not applied.

    NULL times drop whenever a bound is given.
    """
    out = df
    if start is not None:
        out = out.where(F.col(column) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.where(F.col(column) < F.lit(end).cast("timestamp_ntz"))
    return out


def cross_filter(df: DataFrame, selection: DataFrame, shared: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose values on the shared columns appear in ``selection``.

    ``shared`` defaults to the columns both frames have. A selection is small by nature
    (what a user clicked in a chart), but it is still joined as a semi join and left to
    the optimizer rather than forced into a broadcast.
    """
    cols = list(shared) if shared is not None else [c for c in selection.columns if c in df.columns]
    return df.join(selection.select(*cols).distinct(), cols, "left_semi").select(*df.columns)
