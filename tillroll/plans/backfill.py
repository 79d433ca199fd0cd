"""All past weekly runs in one plan, and what each of them changed.

A run on a Sunday uses the newest uploads landed by then. Between two runs nothing changes
for a branch's month unless one of its uploads arrived, so the month goes through a few
states, each valid from one run until the next change. Every state's report is computed once,
from per-upload sums, and then written for all runs in which it held.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.reports import item_sales_group_from_items, lines_per_item
from tillroll.schemas import SCOPE
from tillroll.session import work_dir
from tillroll.sources.tables import read_table

RUN = "run_date"
KEYS = [*SCOPE, "Group_Number", "Group"]
FIGURES = ["Sales", "Taxes", "Total"]


def next_run(upload_date) -> Column:
    """The first Sunday on or after an upload."""
    return F.next_day(F.date_sub(upload_date, 1), "Sun")


def upload_states(tables: list[DataFrame]) -> DataFrame:
    """The states of every (Branch, period): ``run_date`` from which one holds, and the newest
    upload of each table by then (``upload_0``, ``upload_1``, ...; null if there is none yet).

    ``prev_run`` and ``next_run`` are where the states before and after it begin.
    """
    newest = [f"upload_{i}" for i in range(len(tables))]
    landed = reduce(DataFrame.unionByName, [t.select(*SCOPE, "upload_date").distinct().withColumn("i", F.lit(i))
                                            for i, t in enumerate(tables)])
    runs = landed.groupBy(*SCOPE, next_run("upload_date").alias(RUN)).agg(
        *[F.max(F.when(F.col("i") == i, F.col("upload_date"))).alias(name) for i, name in enumerate(newest)])
    order = Window.partitionBy(*SCOPE).orderBy(RUN)
    return runs.select(*SCOPE, RUN, *[F.max(n).over(order).alias(n) for n in newest],
                       F.lag(RUN).over(order).alias("prev_run"), F.lead(RUN).over(order).alias("next_run"))


def reports_by_state(lines: DataFrame, menu: DataFrame, pages: DataFrame, states: DataFrame) -> DataFrame:
    """ITEM_SALES_GROUP of every state, with the ``run_date`` from which it holds."""
    def at(rows: DataFrame, upload: str) -> DataFrame:
        chosen = states.select(*SCOPE, F.col(upload).alias("upload_date"), RUN)
        return rows.join(chosen, [*SCOPE, "upload_date"]).drop("upload_date")

    return item_sales_group_from_items(at(lines_per_item(lines, by_upload=True), "upload_0"), at(menu, "upload_1"),
                                       at(pages, "upload_2"), scope=(*SCOPE, RUN))


def changed_figures(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Report rows that differ from the state before, or that only one of the two has."""
    earlier = states.where("next_run is not null").select(*SCOPE, RUN, "next_run").join(reports, [*SCOPE, RUN]).select(
        F.col("next_run").alias(RUN), *KEYS, *[F.col(c).alias(f"prev_{c}") for c in FIGURES])
    # Sums are never null, so a null figure means that a report lacks the row.
    both = reports.join(earlier, [RUN, *KEYS], "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in FIGURES])
    return both.where(~same).select(RUN, *KEYS, *[c for f in FIGURES for c in (f"prev_{f}", f)])


def weekly_run_backfill(lines: DataFrame, menu: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Write every past run's full report to ``<out>/ITEM_SALES_GROUP/run_date=<Sunday>``, replacing all that was there.

    Runs go from the first Sunday on or after the earliest upload to the one on or after the
    latest. Returns the figures that each run changed.
    """
    spark, out = lines.sparkSession, out.rstrip("/")
    upload_states([lines, menu, pages]).write.mode("overwrite").parquet(f"{out}/states")
    states = spark.read.parquet(f"{out}/states")
    found = reports_by_state(lines, menu, pages, states)
    found.write.mode("overwrite").parquet(f"{out}/reports_by_state")
    found = spark.read.schema(found.schema).parquet(f"{out}/reports_by_state")
    last_run = states.agg(F.max(RUN)).first()[0]
    until = F.coalesce(F.date_sub("next_run", 7), F.lit(last_run))
    runs = states.select(*SCOPE, RUN, F.explode(F.sequence(RUN, until, F.expr("interval 7 days"))).alias("of_run"))
    (found.join(runs, [*SCOPE, RUN]).drop(RUN).withColumnRenamed("of_run", RUN).select(*found.columns)
     .hint("rebalance", RUN).write.mode("overwrite").partitionBy(RUN).parquet(f"{out}/ITEM_SALES_GROUP"))
    return changed_figures(found, states)


def weekly_run_backfill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay all weekly runs over the staged tables."""
    tables = [read_table(spark, root, t) for t in ("bill_lines", "menu_items", "menu_pages")]
    return weekly_run_backfill(*tables, out or work_dir(spark, "weekly_run_backfill"))


# Each run's report from the uploads landed by then, compared with the run a week earlier, as DuckDB SQL.
WEEKLY_REPORTS_SQL = """
WITH u AS (SELECT upload_date AS d FROM bill_lines UNION SELECT upload_date FROM menu_items UNION SELECT upload_date FROM menu_pages),
r AS (SELECT CAST(unnest(generate_series(min(d) + CAST((7 - dayofweek(min(d))) % 7 AS INTEGER),
                                         max(d) + CAST((7 - dayofweek(max(d))) % 7 AS INTEGER), INTERVAL 7 DAY)) AS DATE) AS run_date FROM u),
ln AS (SELECT run_date, Branch, period, max(upload_date) AS upload_date FROM bill_lines JOIN r ON upload_date <= run_date GROUP BY ALL),
mn AS (SELECT run_date, Branch, period, max(upload_date) AS upload_date FROM menu_items JOIN r ON upload_date <= run_date GROUP BY ALL),
pn AS (SELECT run_date, Branch, period, max(upload_date) AS upload_date FROM menu_pages JOIN r ON upload_date <= run_date GROUP BY ALL),
rep AS (
  SELECT ln.run_date, ln.Branch, ln.period, m.PAGE_NUM AS Group_Number, pg.PAGE_NAME AS "Group",
         CAST(coalesce(sum(RAW_PRICE), 0) AS DECIMAL(38,2)) AS Sales, CAST(coalesce(sum(VAT_ADJ), 0) AS DECIMAL(38,2)) AS Taxes,
         CAST(coalesce(sum(RAW_PRICE - VAT_ADJ), 0) AS DECIMAL(38,2)) AS Total
  FROM ln JOIN bill_lines l USING (Branch, period, upload_date)
  JOIN mn ON mn.run_date = ln.run_date AND mn.Branch = ln.Branch AND mn.period = ln.period
  JOIN menu_items m ON m.Branch = mn.Branch AND m.period = mn.period AND m.upload_date = mn.upload_date
                   AND m.REF_NO IS NOT DISTINCT FROM l.REF_NO
  JOIN pn ON pn.run_date = ln.run_date AND pn.Branch = ln.Branch AND pn.period = ln.period
  JOIN menu_pages pg ON pg.Branch = pn.Branch AND pg.period = pn.period AND pg.upload_date = pn.upload_date AND pg.PAGE_NUM = m.PAGE_NUM
  WHERE pg.PAGE_NAME IS NOT NULL GROUP BY ALL)
"""

WEEKLY_RUN_BACKFILL_SQL = WEEKLY_REPORTS_SQL + """,
p AS (SELECT * REPLACE (run_date + 7 AS run_date) FROM rep WHERE run_date < (SELECT max(run_date) FROM r))
SELECT CAST(run_date AS DATE) AS run_date, Branch, period, Group_Number, "Group", p.Sales AS prev_Sales, rep.Sales AS Sales,
       p.Taxes AS prev_Taxes, rep.Taxes AS Taxes, p.Total AS prev_Total, rep.Total AS Total
FROM rep FULL JOIN p USING (run_date, Branch, period, Group_Number, "Group")
WHERE (rep.Sales, rep.Taxes, rep.Total) IS DISTINCT FROM (p.Sales, p.Taxes, p.Total)
"""
