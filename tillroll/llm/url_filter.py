"""URL filter: a blocked Bloom filter of listed URLs, then an exact join of what passes it."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.shared import BROADCAST_ROWS, staged
from tillroll.sources.tables import read_table

WORDS = 4
KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 20
SALTS = 64

# Host, path and verdict of the listed places; a rule also covers subdomains and longer paths.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _bits(key: Column) -> list[Column]:
    """Two bits for each 64-bit word of a block."""
    mixed = F.xxhash64(key)
    bit = lambda i: F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return [bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row per filled block: its number and its words, each key setting two bits in every word."""
    words = keys.select(_block(F.col("key"), blocks).alias("block"),
                        *[w.alias(f"w{i}") for i, w in enumerate(_bits(F.col("key")))])
    return words.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Judge every URL by the longest listed place that covers it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule covers a
    URL if the URL's host is the rule's or a subdomain of it, and its path starts with the
    rule's. Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (host and path
    of the longest one, else null) and ``verdict``; what no rule covers is allowed. Of rules
    of equal length the one with the longer host wins, and of equal places ``block``.

    A URL's possible places (its host's endings, with its path cut to the lengths that rules
    have) are tested against the filter, whose size is bounded; an exact join of the few that
    pass removes false hits. A long list is not broadcast but joined with its rules repeated
    over ``SALTS`` keys, so that a rule that covers a third of all pages fills no single task.

    URLs that are null or have no ``://`` have empty host and path and are allowed. Repeated
    pages and null ids each get their answer. Other columns are ignored.
    """
    rules = staged(rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("key"), F.length("host").alias("host_size"), "verdict",
        F.length("path").alias("path_size")).distinct(), "url-rules")
    count = rules.count()
    sizes = [r[0] for r in rules.select("path_size").distinct().collect()]
    host, path = url_parts(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    if not count:
        return pages.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    blocks = min(MAX_BLOCKS, 1 << (count // KEYS_PER_BLOCK).bit_length())

    labels = F.split("host", "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.filter(F.array(*map(F.lit, sizes)), lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    places = (pages.select("page_id", "url", "path", F.explode(hosts).alias("end"))
              .select("page_id", "url", "end", F.explode(paths).alias("start"))
              .select("page_id", "url", F.concat("end", "start").alias("key")))
    words = F.broadcast(bloom_filter(rules.select("key"), blocks))
    passed = F.lit(True)
    for i, bits in enumerate(_bits(F.col("key"))):
        passed = passed & (F.col(f"w{i}").bitwiseAND(bits) == bits)
    possible = places.withColumn("block", _block(F.col("key"), blocks)).join(words, "block").where(passed) \
        .select("page_id", "url", "key")
    if count <= broadcast_rows:
        hits = possible.join(F.broadcast(rules), "key")
    else:
        salted = rules.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        hits = possible.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")) \
            .join(salted, ["key", "salt"])
    longest = hits.groupBy(F.col("page_id").alias("id"), F.col("url").alias("address")).agg(
        F.max(F.struct(F.length("key").alias("size"), "host_size", "verdict", "key")).alias("best"))
    return pages.join(longest, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("url") == F.col("address")), "left") \
        .select("page_id", "host", "path", F.col("best.key").alias("rule"),
                F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def filter_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge all pages by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, root, "pages"), rules)
