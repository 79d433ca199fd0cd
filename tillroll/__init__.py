"""tillroll: multi-branch point-of-sale reporting on Spark.

Restaurant branches export their POS tables (dBase files) every week. This
package decodes those exports, keeps the newest upload of every branch's month,
joins sales lines and bills to their menu and revenue-center dimensions and
computes the detail, summary and all-branch master reports, plus data-quality,
history and analytics queries over the same tables.

Every function is a ``DataFrame -> DataFrame`` transformation or a thin edge
that reads or writes files; Branch and period are ordinary key columns, so the
same plan serves nine branches or nine million.
"""

__all__ = ["session"]
