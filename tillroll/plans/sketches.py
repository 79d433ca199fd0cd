"""Approximate aggregates and reproducible samples for fast dashboards.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): they are
built with partial aggregation, merge across partitions and periods, and keep
small sets exactly (coupon mode), so small counts come out exact while large
ones carry a relative error near 1.04 / sqrt(2^lg_k). Quantiles use
``percentile_approx``, which returns values present in the data with a rank
error of at most n / accuracy.

The audit sample takes the lines with the smallest hashes of their values and
the seed, so the same seed and input give the same sample on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.latest import cut_aggregate, latest_upload
from tillroll.plans.quality import LINE_COLUMNS
from tillroll.schemas import SCOPE
from tillroll.sources.tables import read_table

LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_bills_per_item(lines: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct bills per (Branch, period, item), all uploads in.

    Sketches are built per upload and item, then the newest upload's are kept."""
    per = cut_aggregate(lines, ["REF_NO"], [F.hll_sketch_agg("BILL_NO", lg_k).alias("_sk")],
                        where=F.col("REF_NO").isNotNull())
    return per.select("Branch", "period", "REF_NO", F.hll_sketch_estimate("_sk").cast("double").alias("bills"))


def approx_distinct_items_per_branch(lines: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct items sold per (Branch, period), all uploads in."""
    per = cut_aggregate(lines, [], [F.hll_sketch_agg("REF_NO", lg_k).alias("_sk")])
    return per.select("Branch", "period",
                      F.coalesce(F.hll_sketch_estimate("_sk").cast("double"), F.lit(0.0)).alias("items"))


def approx_bill_value_quantiles(bills: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of RECEIVED per branch-month."""
    q = F.percentile_approx("RECEIVED", [0.5, 0.9, 0.99], accuracy)
    g = cut_aggregate(bills, [], [q.alias("_q")], where=F.col("RECEIVED").isNotNull())
    return g.select("Branch", "period", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])])


def audit_line_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of ``fraction`` of the newest upload's lines in every branch and month.

    The lines with the smallest hashes are taken, rounded to whole lines. Those clearly below
    the fraction are taken as they are; only the few around it are ranked, so no task
    sorts a branch.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    scale = 1 << 52
    hashed = lines.withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), *LINE_COLUMNS), F.lit(scale)) / F.lit(scale))
    newest = latest_upload(hashed)
    sizes = newest.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("_n"))
    margin = 6 * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n")) + 6 / F.col("_n")
    near = (newest.join(sizes, list(SCOPE)).where(F.col("_h") < fraction + margin)
            .withColumn("_sure", F.col("_h") < fraction - margin))
    sure = near.where("_sure").groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("_taken"))
    order = Window.partitionBy(*SCOPE).orderBy("_h", *LINE_COLUMNS)
    ranked = (near.where("not _sure").withColumn("_rank", F.row_number().over(order))
              .join(sure, list(SCOPE), "left")
              .where(F.col("_rank") + F.coalesce("_taken", F.lit(0)) <= F.round(F.col("_n") * fraction)))
    return near.where("_sure").select(*LINE_COLUMNS).unionByName(ranked.select(*LINE_COLUMNS))


def approx_bills_per_item_job(spark, root):
    return approx_bills_per_item(read_table(spark, root, "bill_lines"))


def approx_distinct_items_per_branch_job(spark, root):
    return approx_distinct_items_per_branch(read_table(spark, root, "bill_lines"))


def approx_bill_value_quantiles_job(spark, root):
    return approx_bill_value_quantiles(read_table(spark, root, "bills"))


def audit_line_sample_job(spark, root):
    return audit_line_sample(read_table(spark, root, "bill_lines"))
