"""SimHash fingerprints of word shingles, and near-duplicate groups by pigeonring filtering.

Two 64-bit fingerprints that differ in at most 3 bits are cut into four segments
arranged in a ring. By the pigeonring principle some segment starts a chain whose
differing bits stay within the proportional budget at every length: 0 bits in the
first segment, 1 in two, 2 in three, 3 in four. Pairs without such a chain are
dropped before the full Hamming check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.shared import connected_components, join_groups, staged
from tillroll.sources.tables import read_table

SEGMENTS = 4
SEGMENT_BITS = 16
MAX_BITS = 3
# Runs of up to this many fingerprints are compared by offset, all runs of a batch at once.
SHORT_RUN = 24


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0) + 1
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, last, 65_536):
        spans = zip(starts[at:min(at + 65_536, last)].tolist(), ends[at:at + 65_536].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3, seed: int = 42, row_col: str | None = None) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fp`` (the 64 bits as a signed long) of every row; null text counts as empty.

    ``row_key`` is the column ``row_col``, or else the id again.
    """

    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                ["doc_id", "row_key", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(row_col or id_col).cast("long").alias("row_key"),
                       F.col(text_col).cast("string").alias("body")) \
        .mapInArrow(run, "doc_id long, row_key long, fp long")


def chain_holds(differing: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Which XORs of two fingerprints keep the chain's budgets from their segment on, full ring included."""
    turn = (segment * SEGMENT_BITS).astype(np.uint64)
    ring = (differing << turn) | (differing >> ((np.uint64(64) - turn) & np.uint64(63)))
    keeps = np.ones(len(ring), dtype=bool)
    for length in range(1, SEGMENTS + 1):
        seen = np.bitwise_count(ring[keeps] >> np.uint64(64 - SEGMENT_BITS * length))
        keeps[keeps] = seen <= length * MAX_BITS // SEGMENTS
    return keeps


def _links_in_long_run(fps: np.ndarray, segment: np.uint64) -> list[tuple[int, int]]:
    """Links that connect what is connected in one run: a search that compares only with rows not yet reached."""
    rest, links = np.arange(len(fps)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = chain_holds(fps[rest] ^ fps[at], np.full(len(rest), segment))
            links += [(at, other) for other in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def links_of_runs(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal key (sorted), enough to connect all that are within the distance."""
    segment = (keys >> np.int64(25)).astype(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    left, right = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for step in range(1, min(SHORT_RUN, len(keys))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        if not len(at):
            break
        at = at[chain_holds(fps[at] ^ fps[at + step], segment[at])]
        left.append(nodes[at])
        right.append(nodes[at + step])
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        own = slice(start, start + size)
        if links := _links_in_long_run(fps[own], segment[start]):
            pairs = nodes[own][np.array(links)]
            left.append(pairs[:, 0])
            right.append(pairs[:, 1])
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _link_batches(batches):
    """Read rows sorted by key and link them run by run; the last run waits for the next batch."""
    held: list[list[np.ndarray]] = []  # parts of the run that is still open, after complete runs
    for batch in batches:
        part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        if not len(part[0]):
            continue
        held.append(part)
        if part[0][0] == part[0][-1] == held[0][0][-1]:
            continue
        keys, fps, nodes = (np.concatenate(x) for x in zip(*held))
        cut = np.searchsorted(keys, keys[-1])
        held = [[keys[cut:], fps[cut:], nodes[cut:]]]
        yield _as_batch(*links_of_runs(keys[:cut], fps[:cut].view(np.uint64), nodes[:cut]))
    if held:
        keys, fps, nodes = (np.concatenate(x) for x in zip(*held))
        yield _as_batch(*links_of_runs(keys, fps.view(np.uint64), nodes))


def _as_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_links(classes: DataFrame) -> DataFrame:
    """Links between classes (``fp``, ``node``) whose fingerprints differ in at most 3 bits.

    Each fingerprint goes to eight keys: a segment and one half of the next. A chain has
    no differing bit in its first segment and at most one in the second, so one of its
    halves agrees, and linked fingerprints meet under a common key. Rows are sorted by key
    and linked run by run with as many links as connect the run, not all of its pairs.
    """
    keys = []
    for segment in range(SEGMENTS):
        ring = F.col("fp") if not segment else F.shiftleft("fp", segment * SEGMENT_BITS).bitwiseOR(
            F.shiftrightunsigned("fp", 64 - segment * SEGMENT_BITS))
        for half in range(2):
            top = F.shiftrightunsigned(ring, 48)
            part = F.shiftrightunsigned(ring, 40 - 8 * half).bitwiseAND(F.lit(255))
            keys.append(F.lit((segment * 2 + half) << 24) + F.shiftleft(top, 8) + part)
    keyed = classes.select(F.explode(F.array(*keys)).alias("key"), "fp", "node")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_batches, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, seed: int = 42, row_col: str | None = None) -> DataFrame:
    """Fingerprint every document and group those that links of at most 3 differing bits connect.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id`` (the smallest id that can be reached). Documents of equal fingerprint
    form one class, so a class of any size costs one row in the search. Null, empty and
    blank texts have fingerprint zero and link like any other. Rows that repeat an id stay
    and share its component if their texts do; a row with null id belongs to the component
    of its class, null if no row of the class has an id. Other columns are ignored.

    ``row_col`` names a column with a unique number for every row. Then rows are grouped by
    their texts alone, whatever ids they share or lack, and ``row_key`` and ``kept`` are
    returned too: exactly one row of each group is kept, of those with the smallest id the
    one with the smallest number.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words, seed, row_col), "fingerprints")
    first = [F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")] if row_col else []
    classes = staged(rows.groupBy("fp").agg(F.min("row_key").alias("node"), F.count(F.lit(1)).alias("n"), *first), "classes")
    roots = connected_components(near_links(classes.where("node is not null")))
    classes = staged(classes.join(roots, "node", "left").select(
        "fp", "n", F.coalesce("root", "node").alias("component_id"), *(["first"] if row_col else [])), "components")
    fingerprint_hex = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    if not row_col:
        return join_groups(rows, classes, ["fp"], "n").select("doc_id", fingerprint_hex, "component_id")
    firsts = staged(classes.groupBy("component_id").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("classes")),
                    "component-firsts")
    classes = staged(join_groups(classes.drop("first"), firsts, ["component_id"], "classes")
                     .select("fp", "n", "first"), "class-firsts")
    return join_groups(rows, classes, ["fp"], "n").select(
        "doc_id", "row_key", fingerprint_hex, F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first.row_key")).alias("kept"))


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_groups(read_table(spark, root, "documents"))
