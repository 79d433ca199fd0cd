"""Language of words and texts by a linear-chain conditional random field.

Affix, n-gram and lexicon features score each word for each language; learned
transitions tie neighbouring words; forward-backward gives every word its
probabilities, also where a text changes language midway.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tillroll.llm.shared import text_slices
from tillroll.sources.tables import read_table

# Numerals such as fractions and circled or raised digits are no letters, though \w has them.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
WORDS = re.compile(rf"[^\W\d_{NUMERALS}]+")
# The same but for numerals, and many times faster: for each character, WORDS goes through all of them.
LETTER_RUNS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
BUCKETS = 1 << 16
LEXICON = 4_000
BLOCK = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The words of a text: its runs of letters."""
    words = LETTER_RUNS.findall(text)
    return words if "".join(words).isalpha() else WORDS.findall(text)


def word_features(words: list[str], lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids of lower-cased words, flat, and the word that each belongs to.

    All two- and three-letter runs of the word with its ends marked (so two-letter affixes
    are among them), its three-letter prefix and suffix, and its place in the lexicon.
    """
    stream = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = stream.astype(np.uint64)
    sizes = np.array([len(w) for w in words]) + 2
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    ids, owners = [], []

    def add(values: np.ndarray, of: np.ndarray) -> None:
        ids.append(((values * _MIX) >> np.uint64(48)).astype(np.int64))
        owners.append(of)

    pair = codes[:-1] * np.uint64(0x100001B3) + codes[1:]
    inside = owner[:-1] == owner[1:]
    add(pair[inside], owner[:-1][inside])
    triple = pair[:-1] * np.uint64(0x100001B3) + codes[2:]
    inside = owner[:-2] == owner[2:]
    add(triple[inside], owner[:-2][inside])
    quad = triple[:-1] * np.uint64(0x100001B3) + codes[3:]
    long = np.flatnonzero(sizes >= 5)
    for at in (ends[long] - sizes[long], ends[long] - 4):
        add(quad[at], long)
    if len(lexicon):
        sums = np.add.reduceat(codes * _powers(owner, ends - sizes), ends - sizes)
        place = np.minimum(np.searchsorted(lexicon, sums), len(lexicon) - 1)
        known = np.flatnonzero(lexicon[place] == sums)
        ids.append(BUCKETS + place[known])
        owners.append(known)
    return np.concatenate(ids), np.concatenate(owners)


def _powers(owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A factor for each place in a word, so that sums tell words apart."""
    place = (np.arange(len(owner)) - starts[owner]).astype(np.uint64) + np.uint64(1)
    mixed = (place * _MIX) ^ (place << np.uint64(29))
    return mixed * _MIX | np.uint64(1)


def word_keys(words: list[str]) -> np.ndarray:
    """The numbers by which the lexicon knows words."""
    stream = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.array([len(w) for w in words]) + 2
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(stream.astype(np.uint64) * _powers(np.repeat(np.arange(len(words)), sizes), starts), starts)


@dataclass
class LanguageModel:
    """Languages, word weights (features x languages), transition weights and the lexicon."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """The score of each word for each language."""
        ids, owner = word_features(words, self.lexicon)
        return np.stack([np.bincount(owner, self.weights[ids, k], len(words))
                         for k in range(len(self.languages))], axis=1)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for each word of texts laid end to end, and the forward sums.

        Texts are cut into blocks of words. The products of each block's transition and
        word factors carry the forward and backward sums from block to block exactly, and
        all blocks are then filled in at once.
        """
        k = len(self.languages)
        step = np.exp(self.transitions - self.transitions.max())
        blocks = -(-lengths // BLOCK)
        first = np.cumsum(blocks) - blocks
        text = np.repeat(np.arange(len(lengths)), lengths)
        within = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        row, column = first[text] + within // BLOCK, within % BLOCK
        word = np.ones((BLOCK, int(blocks.sum()), k))
        word[column, row] = np.exp(scores - scores.max(axis=1, keepdims=True))
        used = np.zeros(word.shape[:2], dtype=bool)
        used[column, row] = True
        unit = lambda x: x / x.sum(axis=-1, keepdims=True)

        product = np.broadcast_to(np.eye(k), (word.shape[1], k, k)).copy()
        for i in range(BLOCK):
            now = (product.reshape(-1, k) @ step).reshape(-1, k, k) * word[i][:, None, :]
            product[used[i]] = (now / now.sum(axis=(1, 2), keepdims=True))[used[i]]
        left, right = np.ones((2, word.shape[1], k)) / k
        order = np.argsort(-blocks, kind="stable")
        counts = np.searchsorted(-blocks[order], -np.arange(1, blocks.max(initial=0)), side="left")
        for i, n in enumerate(counts):
            at = first[order[:n]] + i
            left[at + 1] = unit(np.einsum("nk,nkl->nl", left[at], product[at]))
            at = first[order[:n]] + blocks[order[:n]] - 1 - i
            right[at - 1] = unit(np.einsum("nkl,nl->nk", product[at], right[at]))

        forward, both = np.empty_like(word), np.empty_like(word)
        for i in range(BLOCK):
            left = forward[i] = unit((left @ step) * word[i])
        for i in reversed(range(BLOCK)):
            both[i] = forward[i] * right
            right = np.where(used[i][:, None], unit((right * word[i]) @ step.T), right)
        return unit(both[column, row]), forward[column, row]


def _training_runs(texts: list[list[str]], labels: np.ndarray, length: int, rng) -> tuple[list[str], np.ndarray]:
    """Runs of words that change language now and then, joined from spans of the labelled texts."""
    spans, tags = [], []
    by_label = [np.flatnonzero(labels == k) for k in np.unique(labels)]
    total = min(300_000, 2 * sum(map(len, texts)))
    while total > 0:
        own = by_label[rng.integers(len(by_label))]
        text = texts[own[rng.integers(len(own))]]
        size = int(rng.integers(4, 2 * length))
        at = int(rng.integers(max(1, len(text) - size + 1)))
        spans += text[at:at + size]
        tags += [labels[own[0]]] * len(text[at:at + size])
        total -= size
    keep = max(len(spans) // length, 1) * length
    spans, tags = (spans * (keep // len(spans) + 1))[:keep], (tags * (keep // len(tags) + 1))[:keep]
    return spans, np.array(tags)


def train(texts: list[str], langs: list[str], length: int = 48, rounds: int = 4, seed: int = 7) -> LanguageModel:
    """Fit the field by gradient steps on the log-likelihood of labelled word runs."""
    languages = sorted(set(langs))
    words = [words_of(t.lower()) for t in texts]
    full = [i for i, w in enumerate(words) if w]
    k, rng = len(languages), np.random.default_rng(seed)
    if not full:
        return LanguageModel(languages, np.zeros((BUCKETS + LEXICON, k)), np.zeros((k, k)), np.empty(0, np.uint64))
    run, tags = _training_runs([words[i] for i in full], np.array([languages.index(langs[i]) for i in full]), length, rng)
    keys, counts = np.unique(word_keys(run), return_counts=True)
    lexicon = np.sort(keys[np.argsort(-counts, kind="stable")][:LEXICON])
    model = LanguageModel(languages, np.zeros((BUCKETS + LEXICON, k)), np.zeros((k, k)), lexicon)
    squares, squares_t = np.full_like(model.weights, 1e-3), np.full((k, k), 1e-3)
    batch = 128 * length
    for _ in range(rounds):
        for at in rng.permutation(np.arange(0, len(run), batch)):
            own, truth = run[at:at + batch], np.eye(k)[tags[at:at + batch]]
            ids, owner = word_features(own, lexicon)
            lengths = np.full(len(own) // length, length)
            scores = model.scores(own)
            found, forward = model.marginals(scores, lengths)
            error = found - truth
            grad = np.stack([np.bincount(ids, error[owner, j], len(model.weights)) for j in range(k)], axis=1)
            grad = grad / len(lengths) + 1e-4 * model.weights
            squares += grad * grad
            model.weights -= 0.2 * grad / np.sqrt(squares)
            pairs = np.arange(len(own) - 1)[np.arange(1, len(own)) % length != 0]
            grad_t = (_expected_transitions(np.exp(model.transitions), forward, found, pairs)
                      - truth[pairs].T @ truth[pairs + 1]) / len(lengths)
            squares_t += grad_t * grad_t
            model.transitions -= 0.2 * grad_t / np.sqrt(squares_t)
    return model


def _expected_transitions(step: np.ndarray, forward: np.ndarray, found: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How often each language follows each, summed over neighbouring words."""
    arriving = forward[pairs] @ step
    return step * (forward[pairs].T @ (found[pairs + 1] / arriving))


def fit_language_model(docs: DataFrame, rows: int = 2_000, max_chars: int = 20_000, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on about ``rows`` labelled documents, as many of each language where there are enough.

    The sample is drawn by a hash of the id among documents of at most ``max_chars``
    characters; both bounds keep it within the driver's memory. Rows without text or
    language are not used.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.col(lang_col).alias("label"))
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.empty(0, np.uint64))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    wanted = rows / len(counts)
    rate = F.coalesce(*[F.when(F.col("label") == lang, F.lit(min(1.0, wanted / n))) for lang, n in counts.items()])
    sample = usable.where((share < rate) & (F.length("body") <= max_chars)).select("body", "label") \
        .limit(2 * rows).collect()
    return train([r["body"] for r in sample], [r["label"] for r in sample]) if sample else LanguageModel(
        [], np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.empty(0, np.uint64))


def _word_chances(model: LanguageModel, words: list[str], lengths: np.ndarray) -> np.ndarray:
    """Each word's chance of every language, for texts of the given numbers of words in a row."""
    places: dict[str, int] = {}
    codes = np.array([places.setdefault(w, len(places)) for w in words])
    return model.marginals(model.scores(list(places))[codes], lengths)[0]


def spans_of(model: LanguageModel, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """For each text its stretches in one language: first character, end, and the language of their words."""
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    words = [(i, m) for i, text in enumerate(texts) for m in WORDS.finditer(text.lower())]
    if not model.languages or not words:
        return found
    lengths = np.bincount([i for i, _ in words])
    best = _word_chances(model, [m[0] for _, m in words], lengths[lengths > 0]).argmax(axis=1)
    # Some letters become two in lower case.
    origin = {i: [at for at, c in enumerate(text) for _ in c.lower()]
              for i, text in enumerate(texts) if len(text.lower()) != len(text)}
    for (i, m), language in zip(words, best.tolist()):
        start, end, name = m.start(), m.end(), model.languages[language]
        if i in origin:
            start, end = origin[i][start], origin[i][end - 1] + 1
        if found[i] and found[i][-1][2] == name:
            start = found[i].pop()[0]
        found[i].append((start, end, name))
    return found


def languages_of(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, dict[str, float]]]:
    """For each text its main language, that language's expected share of the words, and all shares."""
    words = [words_of(t.lower()) for t in texts]
    lengths = np.array([len(w) for w in words])
    if not model.languages or not lengths.any():
        return [(UNKNOWN, 0.0, {})] * len(words)
    filled = lengths[lengths > 0]
    chances = _word_chances(model, [w for own in words for w in own], filled)
    shares = iter(np.add.reduceat(chances, np.cumsum(filled) - filled, axis=0) / filled[:, None])
    found: list[tuple[str, float, dict[str, float]]] = []
    for n in lengths:
        if not n:
            found.append((UNKNOWN, 0.0, {}))
            continue
        own = next(shares)
        best = int(own.argmax())
        found.append((model.languages[best], min(1.0, float(own[best])), dict(zip(model.languages, own.tolist()))))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", with_spans: bool = False) -> DataFrame:
    """Predict the language of every whole text from its words alone.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (expected share of
    the words in that language) and ``lang_shares`` (of every language, so that
    code-switched texts can be told). Null texts and texts without a letter get ``und``
    and score 0, as does everything if the model has learned no language. Repeated rows
    get equal answers; other columns are ignored.

    ``with_spans`` adds ``spans``: the stretches of the text (``start``, ``end``, ``language``)
    whose words are most likely in one language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string())])

    def run(batches):
        for batch in batches:
            found = [x for _, texts in text_slices(batch.column(1), 500_000) for x in languages_of(sent.value, texts)]
            langs, scores, shares = zip(*found) if found else ([], [], [])
            answer = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "lang_shares"])
            if with_spans:
                spans = [[dict(zip(("start", "end", "language"), x)) for x in own]
                         for _, texts in text_slices(batch.column(1), 500_000) for own in spans_of(sent.value, texts)]
                answer = answer.append_column("spans", pa.array(spans, pa.list_(span)))
            yield answer

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    answer = T.StructType([rows.schema["doc_id"]]).add("lang_pred", "string").add("score", "double") \
        .add("lang_shares", T.MapType(T.StringType(), T.DoubleType()))
    if with_spans:
        part = T.StructType().add("start", "long").add("end", "long").add("language", "string")
        answer = answer.add("spans", T.ArrayType(part))
    return rows.mapInArrow(run, answer)


def held_out(id_col: str = "doc_id") -> Column:
    """Which documents are kept from training: a quarter, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, by a model fitted on labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_shares")
