"""Reduce overlapping uploads to the newest copy of each branch's month.

Every weekly upload repeats the month so far, so a (Branch, period) arrives
several times. Reports must use only the newest copy and never add copies up.

Plan: a partially aggregated ``max(upload_date)`` per (Branch, period) -- a
table with one row per branch-month, built from three narrow columns -- then a
left-semi join of the rows on (Branch, period, upload_date). No window over a
whole branch-month is needed, so a hot branch never lands in one task. The
newest-upload table is always broadcast: it has one short row per branch and
month, however many rows the uploads have. The planner can't know that, and
would otherwise shuffle and sort all rows of a large table for the join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import SCOPE, UPLOAD


def newest_uploads(df: DataFrame, scope=SCOPE, as_of=None) -> DataFrame:
    """One row per scope with its newest upload_date (on or before ``as_of``)."""
    d = df.select(*scope, UPLOAD)
    if as_of is not None:
        d = d.where(F.col(UPLOAD) <= _date_lit(as_of))
    return d.groupBy(*scope).agg(F.max(UPLOAD).alias(UPLOAD))


def latest_upload(df: DataFrame, scope=SCOPE, as_of=None, reference: DataFrame | None = None) -> DataFrame:
    """Rows of the newest upload of each (Branch, period), unchanged.

    Repeated rows stay; earlier uploads are dropped entirely. With ``as_of``
    the newest upload on or before that date is used and branch-months with no
    upload by then are absent. The newest upload is taken from ``reference``
    when given (the unfiltered table ``df`` was derived from), so that a
    filter or aggregate applied to ``df`` never promotes an older upload.
    """
    rows = df if as_of is None else df.where(F.col(UPLOAD) <= _date_lit(as_of))
    newest = newest_uploads(df if reference is None else reference, scope, as_of)
    return rows.join(F.broadcast(newest), [*scope, UPLOAD], "left_semi")


def cut_aggregate(df: DataFrame, keys, aggs, scope=SCOPE, where=None, as_of=None) -> DataFrame:
    """Aggregate the newest upload of each (Branch, period) by ``scope + keys``.

    Equal to cutting ``df`` and then aggregating, but the aggregation runs
    first, per upload, with map-side partial aggregation; the cut then joins
    one row per upload and key instead of every input row. ``where`` filters rows before aggregating; the newest
    upload is still decided on all rows of ``df``.
    """
    src = df if where is None else df.where(where)
    g = src.groupBy(*scope, UPLOAD, *keys).agg(*aggs)
    return latest_upload(g, scope, as_of=as_of, reference=df).drop(UPLOAD)


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(value.isoformat()[:10]).cast("date")
    return F.lit(str(value)).cast("date")
