"""Best-fit packing of tokenised documents into training sequences, by hierarchical residual packing.

Pieces are dealt out evenly, so that every partition sees the corpus's mix of lengths. Each
packs its own best-fit and emits the bins that are nearly full. What is left is dealt out
again and packed with the underfull bins as items, until one partition holds the rest or
hardly any bins fit together.
"""

from __future__ import annotations

import unicodedata
import zlib
from bisect import bisect_left, insort
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillroll.llm.shared import broadcast_file, staged, tokenizer_file
from tillroll.sources.tables import read_table

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
BIN = ("filled long, members array<struct<doc_id:long, piece:int, start:long, length:long, ids_crc32:long,"
       " offset:long>>")
# Pieces or bins packed at once by a task.
BLOCK = 20_000
# Share of a sequence from which a bin counts as full, and share of the bins from which a round has settled.
FULL = 0.99
SETTLED = 0.95
CACHED_WORDS = 350_000


class WordEncoder:
    """Ids of whole texts, merging only once for each distinct word.

    The vocabulary lower-cases text, drops white space and never merges across the words
    that its split pattern finds, so a text's ids are its words' ids in a row. New words are
    merged together by the vocabulary's ranks, a zero byte standing for the end of a word.
    Texts with characters for which this could differ are encoded whole by the tokenizer.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    # Characters that all Unicode versions class alike, so that they split the same way here and in the tokenizer.
    COMMON = regex.compile("[\\x00-\u024f\u0390-\u03ce\u0400-\u0481\u05d0-\u05ea\u0621-\u064a\u2010-\u2027\u2030-\u205e"
                           "\u20a0-\u20ac\u3001\u3002\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\U0001f600-\U0001f640]*+")
    # Special tokens, controls, and letters whose lower case depends on or changes what is around them.
    WHOLE = ("<|", "\x00", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "İ", "Σ")

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        ranks = word_ranks(self.tokenizer.get_vocab())
        self.merges = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends_word[[i for word, i in ranks.items() if len(word) > 1 and word.endswith(b"\0")]] = True
        self.known: dict[str, bytes] = {}

    def _learn_words(self, new: list[str]) -> None:
        """Encode new words in one text; every word's last id, and no other, ends a word."""
        ids = self.merges.encode_to_numpy("\0".join([*new, ""])).astype("<u4")
        ends, joined, start = np.flatnonzero(self.ends_word[ids]) + 1, ids.tobytes(), 0
        for word, end in zip(new, (4 * ends).tolist(), strict=True):
            self.known[word] = joined[start:end]
            start = end

    def _learn(self, new: set[str]) -> None:
        """Encode what stands between white space: a word, or words and punctuation."""
        mixed = {x: self.WORDS.findall(x) for x in new if not x.isalpha()}
        words = new.difference(mixed).union(*mixed.values()).difference(self.known)
        if words:
            self._learn_words(list(words))
        for x, own in mixed.items():
            self.known[x] = b"".join([self.known[w] for w in own])

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if not self.COMMON.fullmatch(text) or any(x in text for x in self.WHOLE):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        parts = unicodedata.normalize("NFC", text).lower().split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        if new := {x for x in parts if x not in known}:
            self._learn(new)
        return np.frombuffer(b"".join([known[x] for x in parts]), dtype="<u4")


def word_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids, which rise in the order of merges, by the bytes of each token; a zero byte ends a word.

    The vocabulary writes bytes as visible characters: printable Latin-1 ones stand for
    themselves, the others for the characters from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {}
    for token, i in vocabulary.items():
        if not token.startswith("<|"):
            body = token.removesuffix("</w>")
            ranks[bytes(map(byte_of.__getitem__, body)) + b"\0" * (body != token)] = i
    return ranks


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder that a worker keeps from task to task."""
    return WordEncoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each document, add its end id, and cut it into pieces of at most ``capacity`` ids."""
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_path)

    def run(batches):
        encoder = word_encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, i, at, len(part), zlib.crc32(part))
                         for i, at in enumerate(range(0, len(ids), capacity)) for part in [ids[at:at + capacity]]]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("body")) \
        .mapInArrow(run, PIECE)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each item, longest first, goes to the fullest bin that has room.

    Returns the positions of the items of each bin.
    """
    rooms: list[int] = []  # distinct free lengths, ascending
    bins_by_room: dict[int, list[list[int]]] = {}
    bins = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        at = bisect_left(rooms, need)
        if at == len(rooms):
            chosen, room = [], capacity
            bins.append(chosen)
        else:
            room = rooms[at]
            chosen = bins_by_room[room].pop()
            if not bins_by_room[room]:
                del bins_by_room[room], rooms[at]
        chosen.append(item)
        if left := room - need:
            if left not in bins_by_room:
                bins_by_room[left] = []
                insort(rooms, left)
            bins_by_room[left].append(chosen)
    return bins


def _pack_batches(capacity: int):
    """Pack a task's bins, a block at a time, and tell which results are done."""

    def pack(batches: list[pa.RecordBatch]):
        items = pa.Table.from_batches(batches)
        bins = best_fit(items["filled"].to_pylist(), capacity)
        items = items.take(pa.array(np.concatenate(bins))).combine_chunks()
        filled = items["filled"].to_numpy()
        ends = np.cumsum([len(chosen) for chosen in bins])
        firsts = np.concatenate(([0], ends[:-1]))
        # What stands before each item in its bin moves the item's members on.
        before = np.cumsum(filled) - filled
        before -= np.repeat(before[firsts], ends - firsts)
        lists = items["members"].combine_chunks()
        member_ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        members = lists.flatten()
        columns = {f.name: members.field(f.name) for f in members.type}
        columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(before, np.diff(member_ends)))
        members = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        totals = np.add.reduceat(filled, firsts)
        done = totals >= FULL * capacity
        packed = pa.RecordBatch.from_arrays(
            [pa.array(totals), pa.ListArray.from_arrays(pa.array(member_ends[np.append(0, ends)], pa.int32()), members),
             pa.array(done)], ["filled", "members", "done"])
        for at in range(0, len(bins), 5_000):
            yield packed.slice(at, 5_000)

    def run(batches):
        block, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                block.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK:
                yield from pack(block)
                block, rows = [], 0
        if block:
            yield from pack(block)

    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces (``doc_id, piece, start, length, ids_crc32``) into sequences of at most ``capacity``.

    Adds ``sequence_id`` and ``offset``. Bins that are not full go on to the next round,
    however many they are. A round in which hardly any of them fitted together is the last,
    and its bins become sequences as they are. No task grows with the data, and no piece is lost.
    """
    run, finished = _pack_batches(capacity), []
    bins = staged(pieces, "pieces").select(F.col("length").alias("filled"), F.array(F.struct(
        *pieces.columns, F.lit(0).cast("long").alias("offset"))).alias("members"))
    left = bins.count()
    while True:
        parts = max(1, -(-left // BLOCK))
        packed = staged(bins.repartition(parts).mapInArrow(run, f"{BIN}, done boolean"), "packed-bins")
        bins = packed.where("not done").select("filled", "members")
        before, left = left, bins.count()
        if parts == 1 or left > SETTLED * before:
            finished.append(packed)
            break
        finished.append(packed.where("done"))
    return (reduce(DataFrame.unionByName, finished)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode("members").alias("m"))
            .select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset"))


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them into as few sequences of ``capacity`` ids as best-fit finds.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (its place in the
    sequence, gapless). Only documents longer than a sequence are cut. Null and empty texts
    are one end id. Repeated rows are packed as often as they occur, and null ids stay null.
    Other columns are ignored.
    """
    return pack_pieces(token_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col), capacity)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens from all documents."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
