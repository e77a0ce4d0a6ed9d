"""Column expressions shared by the models.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only log action that counts as a dashboard visit; matched exactly.
VISIT_ACTION = "DashboardRestApi.get"

# Label of a subtotal row in the role and dashboard dimensions.
ALL = "All"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_visit(action: Column | str = "action") -> Column:
    """True for the exact dashboard-visit action (case, spaces and suffixes count)."""
    return _col(action) == F.lit(VISIT_ACTION)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a NULL part counts as empty text.

    ``(NULL, 'Roy')`` gives ``' Roy'`` and two NULLs give ``' '``; never NULL.
    """
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def all_label(column: Column | str) -> Column:
    """``'All'`` unless the value is NULL, which stays NULL and so matches no filter."""
    return F.when(_col(column).isNotNull(), F.lit(ALL))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_end(ts: Column | str) -> Column:
    """Last day of the calendar month of a timestamp or date, as a DATE."""
    return F.last_day(_col(ts).cast("date"))


def month_bounds(ts: Column | str, offset: int = 0) -> tuple[Column, Column]:
    """First and last day of the month ``offset`` months after the month of ``ts``."""
    start = month_start(ts)
    if offset:
        start = F.add_months(start, offset)
    return start, F.last_day(start)


def in_reported_month(ts: Column | str, full_last_day: bool = False) -> Column:
    """Whether a visit time falls inside its month as the monthly figures test it.

    The figures compare a timestamp with ``month_end_date``, a DATE, which means that
    day at 00:00:00: visits later on a month's last day fall in no month. With
    ``full_last_day`` the whole last day counts.
    """
    c = _col(ts)
    if full_last_day:
        return c.isNotNull()
    return c.isNotNull() & (c <= F.last_day(c.cast("date")).cast("timestamp_ntz"))


def month_end_gap(ts: Column | str) -> Column:
    """True for a time on a month's last day after 00:00:00 (counted in no month)."""
    c = _col(ts)
    return c.isNotNull() & ~in_reported_month(c)


def month_spine(first: Column | str, last: Column | str) -> Column:
    """Array of month starts from the month of ``first`` through the month of ``last``.

    Inclusive at both ends; NULL when either bound is NULL.
    """
    return F.sequence(month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH"))


def activity_flag(count: Column | str) -> Column:
    """The string ``'yes'`` for a positive count, else ``'no'`` (a missing count is 0)."""
    return F.when(F.coalesce(_col(count), F.lit(0)) > 0, F.lit("yes")).otherwise(F.lit("no"))


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def active_percent(active: Column | str, total: Column | str, exact: bool = False) -> Column:
    """Share of entitled users who visited, in percent, 0 when ``total`` is 0.

    By default the percentage is truncated to a whole number, as integer division of
    ``100 * active`` by ``total`` gives (2 of 3 is 66.0). With ``exact`` it is rounded
    half up to two decimals (66.67), computed in integers so no binary fraction creeps in.
    """
    a = _col(active).cast("long")
    t = _col(total).cast("long")
    if exact:
        hundredths = _int_div(F.lit(20000) * a + t, F.lit(2) * t)
        value = hundredths.cast("double") / F.lit(100.0)
    else:
        value = _int_div(F.lit(100) * a, t).cast("double")
    return F.when(t != 0, value).otherwise(F.lit(0.0))


def safe_ratio(visits: Column | str, active: Column | str) -> Column:
    """``visits / active`` rounded half up to two decimals, 0 when ``active`` is 0.

    Computed exactly in integers: 201 / 200 gives 1.01 and 1 / 8 gives 0.13.
    """
    v = _col(visits).cast("long")
    a = _col(active).cast("long")
    hundredths = _int_div(F.lit(200) * v + a, F.lit(2) * a)
    return F.when(a != 0, hundredths.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))
