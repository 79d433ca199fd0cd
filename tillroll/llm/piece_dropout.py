"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Merges run by an agenda, best score first. A keyed hash of the merge decides whether it is
skipped, so each key gives another segmentation of the same text, the same one every time.
Every document has a key of its own. The words of many documents are merged together: each
round takes the next merge from the agenda of every word at once.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.shared import broadcast_file, text_slices, tokenizer_file
from tillroll.sources.tables import read_table

# Stretches that no merge crosses: words with the spaces before them, and in most vocabularies
# also the letters and the signs of a word (raised digits count as signs).
SPACED_WORD = re.compile(r" +[^ ]*|[^ ]+")
LETTERS_OR_SIGNS = re.compile(r" *[^\W\d_¹²³]+| *(?:[^\w ]|[\d_¹²³])+| +")
SPACE = "▁"
CACHED_UNITS = 300_000
MASK = 2**64 - 1
SPREAD = 0x9E3779B97F4A7C15
SHORT_UNIT = 64
# Widths of the tables in which words are merged together; longer words are merged one by one.
WIDTHS = (4, 7, 10, 14, 20, 32)
NO_MERGE = 2**31 - 1
# Characters whose words are merged together.
SLICE_CHARS = 400_000
NEVER = float("inf")


def draw(one: str, other: str, seed: int) -> int:
    """A merge's number, which a key turns into a decision."""
    return xxhash.xxh64_intdigest(f"{one}\0{other}".encode(), seed)


class MergeTable:
    """All merges of a vocabulary, found by the ids of their two pieces."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], dropout: float, seed: int):
        merges = sorted((ids[text[:at]] << 32 | ids[text[at:]], i, -scores[text], draw(text[:at], text[at:], seed))
                        for text, i in ids.items() for at in range(1, len(text)) if text[:at] in ids and text[at:] in ids)
        keys, into, costs, drawn = zip(*merges) if merges else [[]] * 4
        # A last entry that no pair has stands for pairs that don't merge.
        self.keys = np.array([*keys, 2**63 - 1], dtype=np.int64)
        self.into = np.array([*into, -1], dtype=np.int64)
        self.drawn = np.array([*drawn, 0], dtype=np.uint64)
        self.ranks = np.append(np.unique(np.array(costs, dtype=float), return_inverse=True)[1], NO_MERGE).astype(np.int64)
        self.bound = int(dropout * 2**64)
        # Merges by a hash of their pair: the first free one of a few neighbouring slots.
        self.shift = np.uint64(64 - max(8, (4 * len(self.keys)).bit_length()))
        slots = np.full((1 << (64 - int(self.shift))) + 64, len(self.keys) - 1)
        self.reach = 1
        for i, at in enumerate(self._slot(self.keys[:-1]).tolist()):
            place = at
            while slots[place] != len(self.keys) - 1:
                place += 1
            slots[place] = i
            self.reach = max(self.reach, place - at + 1)
        self.slots = slots

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(SPREAD)) >> self.shift).astype(np.int64)

    def find(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Numbers of the merges of two pieces each; the last number where they don't merge."""
        keys = one << 32 | other
        at = self._slot(keys)
        found = self.slots[at]
        open_ = np.flatnonzero((self.keys[found] != keys) & (found != len(self.keys) - 1))
        for step in range(1, self.reach):
            if not len(open_):
                break
            found[open_] = self.slots[at[open_] + step]
            own = found[open_]
            open_ = open_[(self.keys[own] != keys[open_]) & (own != len(self.keys) - 1)]
        found[open_] = len(self.keys) - 1
        return found

    def merge(self, parts: np.ndarray, keys: np.ndarray) -> None:
        """Merge words in place: a row of piece ids each, filled up with -1, and the key that decides on skips.

        In every round each word does or skips its best merge, the leftmost of equals.
        """
        rows, words, none = np.arange(len(parts)), parts.copy(), len(self.keys) - 1
        places = np.arange(parts.shape[1])
        merges = np.full(parts.shape, none)
        both = words[:, 1:] >= 0
        merges[:, :-1][both] = self.find(words[:, :-1][both], words[:, 1:][both])
        while len(rows):
            ranks = self.ranks[merges]
            at = ranks.argmin(axis=1)
            mine = np.arange(len(rows))
            going = ranks[mine, at] != NO_MERGE
            if not going.all():
                parts[rows[~going]] = words[~going]
                rows, words, merges, keys, at = rows[going], words[going], merges[going], keys[going], at[going]
                mine = mine[:len(rows)]
            merge = merges[mine, at]
            skipped = (self.drawn[merge] ^ keys) * np.uint64(SPREAD) < self.bound if self.bound else np.zeros(len(rows), bool)
            merges[mine[skipped], at[skipped]] = none
            done = np.flatnonzero(~skipped)
            at, column = at[done], at[done][:, None]
            own, next_ = words[done], merges[done]
            own[np.arange(len(done)), at] = self.into[merge[done]]
            # Close the gap that the second piece leaves.
            own[:, :-1] = np.where(places[:-1] > column, own[:, 1:], own[:, :-1])
            next_[:, :-1] = np.where(places[:-1] >= column, next_[:, 1:], next_[:, :-1])
            own[:, -1], next_[:, -1] = -1, none
            for left in (at - 1, at):
                ok = np.flatnonzero((left >= 0) & (left + 1 < own.shape[1]))
                ok = ok[own[ok, left[ok] + 1] >= 0]
                next_[ok, left[ok]] = self.find(own[ok, left[ok]], own[ok, left[ok] + 1])
            words[done], merges[done] = own, next_


class MergeCosts(dict):
    """Cost of merging two neighbouring pieces, none without a score; and whether a key skips the merge."""

    def __init__(self, scores: dict[str, float], dropout: float, seed: int, key: int):
        super().__init__()
        self.scores, self.bound, self.seed, self.key = scores, int(dropout * 2**64), seed, key
        self.drawn: dict[tuple[str, str], int] = {}

    def __missing__(self, pair: tuple[str, str]) -> float:
        if len(self) > CACHED_UNITS:
            self.clear()
        score = self.scores.get(pair[0] + pair[1])
        self[pair] = NEVER if score is None else -score
        return self[pair]

    def skips(self, pair: tuple[str, str]) -> bool:
        """Decide on a merge that is next."""
        if not self.bound:
            return False
        drawn = self.drawn.get(pair)
        if drawn is None:
            if len(self.drawn) > CACHED_UNITS:
                self.drawn.clear()
            drawn = self.drawn[pair] = draw(*pair, self.seed)
        return ((drawn ^ self.key) * SPREAD & MASK) < self.bound


def merge_short(parts: list[str], costs: MergeCosts) -> list[str]:
    """Merge with the agenda as a plain list in text order: fastest for a word, quadratic in its length."""
    agenda = [costs[pair] for pair in zip(parts, parts[1:])]
    while agenda and (best := min(agenda)) != NEVER:
        at = agenda.index(best)
        if costs.skips((parts[at], parts[at + 1])):
            agenda[at] = NEVER
            continue
        parts[at] += parts.pop(at + 1)
        del agenda[at]
        if at:
            agenda[at - 1] = costs[parts[at - 1], parts[at]]
        if at < len(agenda):
            agenda[at] = costs[parts[at], parts[at + 1]]
    return parts


def merge_long(parts: list[str | None], costs: MergeCosts) -> list[str]:
    """Merge with the agenda as a heap, for units of any length."""
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    agenda: list[tuple[float, int, str, str]] = []

    def consider(left: int) -> None:
        right = after[left]
        if left >= 0 and right < len(parts) and (cost := costs[parts[left], parts[right]]) != NEVER:
            heapq.heappush(agenda, (cost, left, parts[left], parts[right]))

    for i in range(len(parts) - 1):
        consider(i)
    while agenda:
        _, left, one, other = heapq.heappop(agenda)
        if parts[left] != one or (right := after[left]) >= len(parts) or parts[right] != other:
            continue
        if costs.skips((one, other)):
            continue
        parts[left], parts[right] = one + other, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        consider(left)
        consider(before[left])
    return [p for p in parts if p is not None]


class DropoutEncoder:
    """Encodes texts with a BPE model, skipping a share of the merge types for each key."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        pieces = SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.texts: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.texts.append(bytes([value]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.texts.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.ids[text], self.scores[text] = i, pieces.get_score(i)
                self.texts.append(text.encode())
        mixed = any(len(LETTERS_OR_SIGNS.findall(text)) > 1 for text in self.ids)
        self.units = SPACED_WORD if mixed else LETTERS_OR_SIGNS
        self.costs = MergeCosts(self.scores, dropout, seed, 0)
        self.table = MergeTable(self.ids, self.scores, dropout, seed)
        self.chars = np.full(0x110000, -1, dtype=np.int64)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.chars[ord(text)] = i

    def segment(self, unit: str) -> list[str]:
        """Merge a unit's characters by score, then from the left, as far as the key allows."""
        merge = merge_short if len(unit) <= SHORT_UNIT else merge_long
        return merge(list(unit), self.costs)

    def _merged(self, unit: str, key: int) -> list[int]:
        """Ids of one unit by itself."""
        self.costs.key = key
        ids = []
        for part in self.segment(unit):  # A character that the vocabulary lacks is written as its bytes.
            ids += [self.ids[part]] if part in self.ids else map(self.byte_ids.__getitem__, part.encode())
        return ids

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of texts, each under its own key.

        Texts are cut into units: no piece of the vocabulary reaches from one into the next.
        """
        own = [self.units.findall(" " + text) if text else [] for text in texts]
        units = [unit for found in own for unit in found]
        counts = np.array([len(found) for found in own], dtype=np.int64)
        key_of = np.repeat(np.array([key & MASK for key in keys], dtype=np.uint64), counts)
        lengths = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        starts = np.cumsum(lengths) - lengths
        chars = self.chars[np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        alone = lengths > WIDTHS[-1]
        if (chars < 0).any():
            alone |= np.minimum.reduceat(chars, starts) < 0
        found = {i: self._merged(units[i], int(key_of[i])) for i in np.flatnonzero(alone).tolist()}
        sizes = np.zeros(len(units), dtype=np.int64)
        merged = []
        for least, width in zip((0, *WIDTHS), WIDTHS):
            mine = np.flatnonzero(~alone & (lengths > least) & (lengths <= width))
            if not len(mine):
                continue
            places = np.arange(width)
            inside = places < lengths[mine][:, None]
            parts = np.where(inside, chars[np.minimum(starts[mine][:, None] + places, len(chars) - 1)], -1)
            self.table.merge(parts, key_of[mine])
            sizes[mine] = (parts >= 0).sum(axis=1)
            merged.append((mine, parts))
        for i, ids in found.items():
            sizes[i] = len(ids)
        ends = np.cumsum(sizes)
        result = np.empty(ends[-1] if len(ends) else 0, dtype="<i4")
        for mine, parts in merged:
            inside = parts >= 0
            result[((ends - sizes)[mine][:, None] + np.arange(parts.shape[1]))[inside]] = parts[inside]
        for i, ids in found.items():
            result[ends[i] - sizes[i]:ends[i]] = ids
        return np.split(result, np.append(0, ends)[np.cumsum(counts)[:-1]]) if texts else []

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, whatever merges were skipped."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def worker_encoder(model: bytes, dropout: float, seed: int) -> DropoutEncoder:
    """The encoder that a worker keeps from task to task."""
    return DropoutEncoder(model, dropout, seed)


def encode_with_dropout(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with merge-dropout.

    Each document has a hash key of its own by its id, so the ways in which words are
    segmented grow with the corpus; another ``seed`` (of another epoch, say) changes them all.
    Returns one row per input row: ``doc_id``, ``ids``, ``n_pieces`` and ``lossless`` (the ids
    decode to the text). Null and empty texts have no ids and are lossless. Repeated rows
    get equal ids, null ids share a key, and other columns are ignored.
    """
    model = broadcast_file(docs.sparkSession, model_path)

    def run(batches):
        encoder = worker_encoder(model.value, dropout, seed)
        for batch in batches:
            found, same, keys = [], [], batch.column(2).to_pylist()
            for at, texts in text_slices(batch.column(1), SLICE_CHARS):
                own = encoder.encode_all(texts, keys[at:at + len(texts)])
                found += own
                same += [encoder.decode(ids) == text for ids, text in zip(own, texts)]
            sizes = np.array([len(x) for x in found], dtype=np.int32)
            ids = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                pa.array(np.concatenate([np.empty(0, "<i4"), *found]), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(sizes), pa.array(same, pa.bool_())],
                                             ["doc_id", "ids", "n_pieces", "lossless"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"),
                       F.xxhash64(F.col(id_col)).alias("key"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_kind}, ids array<int>, n_pieces int, lossless boolean")


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn ids back into texts: ``doc_id`` and ``text``. Null ids stand for an empty text."""
    model = broadcast_file(encoded.sparkSession, model_path)

    def run(batches):
        encoder = worker_encoder(model.value, 0.0, 0)
        for batch in batches:
            texts = [encoder.decode(np.array(ids.as_py() or [], dtype="<i4")) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def encode_with_dropout_job(spark: SparkSession, root: str) -> DataFrame:
    """Subword-regularised ids of all documents."""
    return encode_with_dropout(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
