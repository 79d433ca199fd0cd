"""Token counts by a byte-pair tokenizer compiled to a deterministic transducer.

A state holds what the tokens of the text so far depend on; each transition reads one
character and is annotated with the change in the number of tokens, so a text's count is
the sum along its path. States are compiled when a text first reaches them.

Before white space the transducer always returns to its start state. So the path of a short
word, with the white space before it, is one long transition from start to start, annotated
with the word's number of tokens. These are compiled from the tokenizer's merges, many words
at once. Only longer stretches without white space are read character by character.

A chunk of a text maps the state before it to the state after it and a count. Chunks of
long texts are mapped in parallel, and their maps are composed in order.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer, pre_tokenizers

from tillroll.llm.shared import broadcast_file, tokenizer_file
from tillroll.sources.tables import read_table

# Transitions kept compiled by a worker (some 200 MB with their states); beyond that it starts afresh.
COMPILED = 400_000
# Words that have a transition of their own, about so many, and their greatest length.
WORDS = 500_000
WORD_CHARS = 64
# What white space separates, and the separator characters that Python takes for white space but tokenizers don't.
UNIT = re.compile(r"\s*\S+|\s+")
SEPARATORS = re.compile("[\x1c-\x1f]")
# The split pattern of byte-level tokenizers, and characters on whose kind all Unicode versions agree.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
LATIN = re.compile("[\x00-\u017f\u2010-\u2027]*")
END = "<end>"
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


class CountingTransducer:
    """Counts the tokens of texts exactly as a byte-level BPE tokenizer with its usual word split does.

    Within a word, the last token of each prefix is the one token that fits behind the last
    token of the prefix before it: the two encode to themselves. A state keeps, for the
    longest ending that may still begin a token, the last tokens at each of its places and
    their relative counts. Between words it keeps what the split pattern needs: the kind of
    run, white space that may belong to the next word, and a contraction that has begun.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.words = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.prefixes = {w[:i] for w in self.words for i in range(1, len(w) + 1)}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bytes_of: dict[str, str] = {}
        self.kinds: dict[str, str] = {}
        self.units: dict[str, int] = {}
        self.merges = self._merges(json.loads(vocabulary)["model"])
        self._reset()

    def _reset(self) -> None:
        self.nodes: dict = {}
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.compiled = 0
        self.start = self._node(("start",))

    def _node(self, state: tuple) -> dict:
        """A state's transitions by character; the state itself stands under None."""
        if state not in self.nodes:
            self.nodes[state] = {None: state}
        return self.nodes[state]

    def _kind(self, char: str) -> str:
        """Letter, number, white space or other, as the tokenizer's own split sees it."""
        if char not in self.kinds:
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            alone = [k for k, lead in (("L", "a"), ("N", "1"), ("P", "!")) if len(split(lead + char)) == 1]
            self.kinds[char] = alone[0] if alone else "S"
        return self.kinds[char]

    def _bytes(self, char: str) -> str:
        """The character's bytes in the vocabulary's alphabet."""
        if char not in self.bytes_of:
            split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self.bytes_of[char] = "".join(x for x, _ in split(char))
        return self.bytes_of[char]

    def _follows(self, last: str | None, token: str) -> bool:
        pair = (last, token)
        if pair not in self.fits:
            got = [t.value for t in self.model.tokenize((last or "") + token)]
            self.fits[pair] = got == ([last, token] if last else [token])
        return self.fits[pair]

    def _extend(self, word: tuple, char: str) -> tuple[tuple, int]:
        """Add a character to a word's state; the change in its number of tokens."""
        tail, places = word
        gained = 0
        for byte in self._bytes(char):
            tail += byte
            for at, (last, count) in enumerate(places):
                if tail[at:] in self.words and self._follows(last, tail[at:]):
                    added, token = count + 1, tail[at:]
                    break
            places = [(last, count - added) for last, count in places] + [(token, 0)]
            cut = 0
            while tail[cut:] and tail[cut:] not in self.prefixes:
                cut += 1
            tail, places = tail[cut:], places[cut:]
            gained += added
        return (tail, tuple(places)), gained

    NEW = ("", ((None, 0),))

    def _begin(self, char: str) -> tuple[tuple, int]:
        """The state after the first character of a new word."""
        kind = self._kind(char)
        word, count = self._extend(self.NEW, char)
        if kind == "S":
            return ("space", self.NEW, char), count
        return (("quote", word) if char == "'" else ("run", kind, word)), count

    def _step(self, state: tuple, char: str) -> tuple[tuple, int]:
        """Where a character leads, and how many tokens more the text would have if it ended there."""
        kind = self._kind(char)
        if state[0] == "run" and kind == state[1]:
            word, more = self._extend(state[2], char)
            return ("run", kind, word), more
        if state[0] == "space":
            _, before, pending = state
            joined, undone = self._extend(before, pending)
            if kind == "S":
                _, more = self._extend(joined, char)
                return ("space", joined, char), more
            alone, count = self._extend(self.NEW, pending)
            if pending == " ":
                word, more = self._extend(alone, char)
                return ("run", kind, word), count + more - undone
            after, more = self._begin(char)
            return after, count + more - undone
        if state[0] == "quote":
            if char in CONTRACTIONS:
                return ("start",), self._extend(state[1], char)[1]
            if any(c[0] == char for c in CONTRACTIONS):
                return ("half", state[1], char), self._extend(self.NEW, char)[1]
            if kind == "P":
                word, more = self._extend(state[1], char)
                return ("run", kind, word), more
        if state[0] == "half":
            _, quote, first = state
            letter, count = self._extend(self.NEW, first)
            if first + char in CONTRACTIONS:
                word, more = self._extend(quote, first)
                return ("start",), more + self._extend(word, char)[1] - count
            return self._step(("run", "L", letter), char)
        return self._begin(char)

    def _compile(self, node: dict, char: str) -> tuple[dict, int]:
        if self.compiled >= COMPILED:
            state = node[None]
            self._reset()
            node = self._node(state)
        self.compiled += 1
        after, more = self._step(node[None], char)
        node[char] = self._node(after), more
        return node[char]

    def _merges(self, model: dict) -> Encoding | None:
        """The tokenizer's merges by rank, if its ids rise in the order of merges; else none."""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        ids = [model["vocab"][a + b] for a, b in pairs]
        if ids != sorted(ids):
            return None
        # Printable Latin-1 bytes stand for themselves in the vocabulary, the others for the characters from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b != 173)]
        byte_of = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
        words = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in words.items()}
        self.end = max(ranks.values()) + 1
        return Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END: self.end})

    def _compile_words(self, new: set[str]) -> None:
        """Annotate new words with their number of tokens."""
        short = [unit for unit in new if len(unit) <= WORD_CHARS]
        if self.merges:
            plain = [unit for unit in short if LATIN.fullmatch(unit) and END not in unit]
            ids = self.merges.encode_to_numpy(END.join([*plain, ""]), allowed_special={END})
            self.units.update(zip(plain, (np.diff(np.flatnonzero(ids == self.end), prepend=-1) - 1).tolist()))
            short = [unit for unit in short if unit not in self.units]
        found = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        self.units.update(zip(short, map(len, found)))
        self.units.update((unit, self.walk(unit)) for unit in new if len(unit) > WORD_CHARS)

    def count(self, text: str) -> int:
        """Tokens of a text that holds no special token's string."""
        if SEPARATORS.search(text):
            return self.walk(text)
        units, total = UNIT.findall(text), 0
        # A slice at a time, so that a long text can't fill the table beyond its limit by more than a slice.
        for at in range(0, len(units), WORDS):
            own = units[at:at + WORDS] if len(units) > WORDS else units
            if new := set(own).difference(self.units):
                if len(self.units) > WORDS:
                    self.units.clear()
                    new = set(own)
                self._compile_words(new)
            total += sum(map(self.units.__getitem__, own))
            for unit in new:
                if len(unit) > WORD_CHARS:
                    del self.units[unit]
        return total

    def walk(self, text: str) -> int:
        """Tokens of a text that holds no special token's string, read character by character."""
        node, total = self.start, 0
        for char in text:
            try:
                node, more = node[char]
            except KeyError:
                node, more = self._compile(node, char)
            total += more
        return total

    def count_with_special(self, text: str) -> int:
        """Tokens of a text in which each special token's string is one token, the tokenizer's default."""
        parts, found = [text], 0
        for string in self.special:
            if string in text:
                parts = [x for part in parts for x in part.split(string)]
                found = len(parts) - 1
        return found + sum(self.count(part) for part in parts)


@lru_cache(maxsize=1)
def worker_transducer(vocabulary: bytes) -> CountingTransducer:
    """The transducer that a worker keeps from task to task, with all that it has compiled."""
    return CountingTransducer(vocabulary.decode("utf-8"))


@dataclass
class StateMap:
    """What a chunk does to any state before it.

    Where white space follows other characters, the state no longer depends on what came
    before. So the chunk's map is its ``head`` up to the first such place, run from the given
    state, then a fixed ``count`` up to the last one, and the state that ``tail`` leads to.
    A chunk without such a place is all head (``count`` is None).
    """

    head: str
    count: int | None
    tail: str


def chunk_map(transducer: CountingTransducer, chunk: str) -> StateMap:
    """Map a chunk that may begin and end anywhere."""
    cuts = [i for i in range(1, len(chunk)) if chunk[i] in " \n\t\r" and not chunk[i - 1].isspace()]
    if not cuts:
        return StateMap(chunk, None, "")
    return StateMap(chunk[:cuts[0]], transducer.count(chunk[cuts[0]:cuts[-1]]), chunk[cuts[-1]:])


def compose(transducer: CountingTransducer, a: StateMap, b: StateMap) -> StateMap:
    """The map of two neighbouring chunks; associative."""
    if a.count is None:
        return StateMap(a.head + b.head, b.count, b.tail)
    if b.count is None:
        return StateMap(a.head, a.count, a.tail + b.head)
    return StateMap(a.head, a.count + transducer.count(a.tail + b.head) + b.count, b.tail)


def scan_maps(transducer: CountingTransducer, maps: list[StateMap]) -> int:
    """Tokens of a whole text from its chunks' maps, composed pairwise in rounds."""
    while len(maps) > 1:
        maps = [compose(transducer, a, b) if b else a for a, b in zip_longest(maps[::2], maps[1::2])]
    return transducer.count(maps[0].head) + (maps[0].count or 0) + transducer.count(maps[0].tail) if maps else 0


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024, chunk_chars: int = 1_000_000,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``. Texts of over ``chunk_chars`` characters are cut into chunks that are
    mapped by different tasks; their small maps meet again by row. Texts with the string of
    a special token are never cut. Null texts count as empty (0 bytes, 0 tokens), repeated
    rows each get their count, null ids stay null, and other columns are ignored.
    """
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_path)
    special = [t.content for t in Tokenizer.from_file(vocabulary_path).get_added_tokens_decoder().values()]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    cut = F.length("body") > chunk_chars
    for string in special:
        cut = cut & ~F.contains("body", F.lit(string))

    def whole(batches):
        transducer = worker_transducer(vocabulary.value)
        for batch in batches:
            found = [transducer.count_with_special(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    def mapped(batches):
        transducer = worker_transducer(vocabulary.value)
        for batch in batches:
            maps = [chunk_map(transducer, t.as_py()) for t in batch.column(4)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([m.head for m in maps], pa.string()),
                 pa.array([m.count for m in maps], pa.int64()), pa.array([m.tail for m in maps], pa.string())],
                ["row", "doc_id", "n_bytes", "place", "head", "inner", "tail"])

    def joined(batches):
        transducer = worker_transducer(vocabulary.value)
        for batch in batches:
            found = [scan_maps(transducer, [StateMap(m["head"], m["inner"], m["tail"]) for m in maps.as_py()])
                     for maps in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = f"doc_id {id_kind}, n_bytes long, n_tokens long"
    n_bytes = F.octet_length("body").cast("long").alias("n_bytes")
    short = rows.where(~cut).select("doc_id", n_bytes, "body").mapInArrow(whole, counted)
    # At most 64 chunks a text: cutting one out reads the text from its start.
    size = F.greatest(F.lit(chunk_chars), F.ceil(F.length("body") / 64).cast("int"))
    chunks = (rows.where(cut).withColumn("row", F.monotonically_increasing_id()).withColumn("size", size)
              .select("row", "doc_id", n_bytes, "body", "size",
                      F.explode(F.sequence(F.lit(1), F.length("body"), F.col("size"))).alias("place"))
              .select("row", "doc_id", "n_bytes", "place", F.substring("body", F.col("place"), F.col("size")).alias("chunk"))
              .repartition("row", "place"))
    maps = chunks.mapInArrow(
        mapped, f"row long, doc_id {id_kind}, n_bytes long, place int, head string, inner long, tail string")
    long = (maps.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"), F.sort_array(
        F.collect_list(F.struct("place", "head", "inner", "tail"))).alias("maps"))
        .select("doc_id", "n_bytes", "maps").mapInArrow(joined, counted))
    return short.unionByName(long).withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1024 tokens."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
