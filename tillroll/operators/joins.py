"""Scoped, null-safe left joins.

POS numbers are branch-local, so every join also matches Branch and period.
Business keys compare null-safe: a line without an item number reaches a menu
row without one. Duplicate dimension rows multiply the left rows, exactly as
a relational left join does; nothing is de-duplicated silently.

No broadcast hint is forced: the planner broadcasts a side whose estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
re-checks the measured size at runtime. Larger sides (menus grow with branches
times months) fall back to a sort-merge join with skew splitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import SCOPE


def scoped_join(left: DataFrame, right: DataFrame, left_key: str | None, right_key: str | None = None,
                take=(), scope=SCOPE, how: str = "left", null_safe: bool = True) -> DataFrame:
    """Join ``right``'s ``take`` columns onto ``left`` on scope + key.

    Scope columns compare with plain equality (they are never null); the
    business key compares null-safe unless ``null_safe`` is False. The left
    key is kept; the right key and scope columns are dropped. For semi and
    anti joins ``take`` is ignored.
    """
    right_key = right_key or left_key
    tag = "_r_"
    rsel = [F.col(s).alias(tag + s) for s in scope]
    if right_key is not None:
        rsel.append(F.col(right_key).alias(tag + "key"))
    if how not in ("left_semi", "left_anti", "semi", "anti"):
        rsel += [F.col(c) for c in take]
    r = right.select(*rsel)
    cond = [left[s] == r[tag + s] for s in scope]
    if right_key is not None:
        lk, rk = left[left_key], r[tag + "key"]
        cond.append(lk.eqNullSafe(rk) if null_safe else lk == rk)
    joined = left.join(r, reduce(lambda a, b: a & b, cond), how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    drop = [tag + s for s in scope] + ([tag + "key"] if right_key is not None else [])
    return joined.drop(*drop)


def shared_join(left: DataFrame, lookup: DataFrame, key: str, take=(), how: str = "left",
                lookup_key: str | None = None) -> DataFrame:
    """Join a lookup shared by all branches, on one exact, null-safe key."""
    lookup_key = lookup_key or key
    r = lookup.select(F.col(lookup_key).alias("_r_key"), *[F.col(c) for c in take])
    joined = left.join(r, left[key].eqNullSafe(r["_r_key"]), how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop("_r_key")


def key_set(df: DataFrame, key: str, scope=SCOPE, keep_null: bool = True) -> DataFrame:
    """Distinct (scope, key) values of a table, for existence tests."""
    d = df.select(*scope, key)
    if not keep_null:
        d = d.where(F.col(key).isNotNull())
    return d.distinct()
