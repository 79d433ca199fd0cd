"""Token counts, packing and merge-dropout against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import packing, piece_dropout, token_counts
from tillroll.llm.shared import tokenizer_file
from tillroll.sources.tables import read_table

BYTE_BPE, WORD_BPE, PIECES = map(tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
SCRAPS = ["<|endoftext|>", "<|startoftext|>", "the", " The", "'s", "'S", "'re", "'ve", "''ll", "\n\n", "  ", "\t", "İ", "Σ",
          "é", "e\u0301", "½", "!", "...", "日本", "😀", "\x1c", "\x85", "\xa0", "\u2028", "12", " 3", "strength", "ing"]


def scraps(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices(SCRAPS, k=draw.randint(0, 14))) for _ in range(n)]


def test_transducer_counts_as_the_tokenizer():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    transducer = token_counts.CountingTransducer(tokenizer.to_str())
    for text in scraps(1, 6_000):
        assert transducer.count_with_special(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_transducer_starts_afresh_when_full(monkeypatch):
    monkeypatch.setattr(token_counts, "COMPILED", 5)
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    transducer = token_counts.CountingTransducer(tokenizer.to_str())
    for text in scraps(2, 100):
        assert transducer.count_with_special(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_chunk_maps_compose_at_any_cut():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    transducer = token_counts.CountingTransducer(tokenizer.to_str())
    for text in scraps(3, 400):
        text = text.replace("<|endoftext|>", " end ")
        for size in (1, 3, 7):
            maps = [token_counts.chunk_map(transducer, text[i:i + size]) for i in range(0, len(text), size)]
            assert token_counts.scan_maps(transducer, maps) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_of_cut_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    whole = token_counts.count_tokens(docs, BYTE_BPE)
    cut = token_counts.count_tokens(docs, BYTE_BPE, chunk_chars=700)
    assert whole.exceptAll(cut).isEmpty() and whole.count() == cut.count() == docs.count()
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in whole.collect():
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 1024)


def test_word_encoder_gives_the_tokenizers_ids():
    with open(WORD_BPE, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    for text in scraps(4, 6_000):
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_merging_by_rank_gives_the_tokenizers_ids():
    with open(WORD_BPE, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    draw = random.Random(6)
    words = [w.removesuffix("</w>") for w in encoder.tokenizer.get_vocab() if w.isascii() and "<|" not in w]
    words += ["".join(draw.choices(words, k=3)) for _ in range(30_000)]
    words += ["".join(draw.choices("abcdeinorstéñüß", k=draw.randint(1, 14))) for _ in range(30_000)]
    text = " ".join(words)
    assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block", [50_000, 40])
def test_packed_sequences(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK", block)
    docs = read_table(spark, sf001, "documents")
    rows = packing.pack_documents(docs, WORD_BPE, capacity=512).collect()
    tokenizer = Tokenizer.from_file(WORD_BPE)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for i, at in enumerate(range(0, len(ids), 512)):
            r, part = pieces.pop((doc.doc_id, i)), ids[at:at + 512]
            assert (r.start, r.length, r.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    fewest = -(-sum(r.length for r in rows) // 512)
    assert len(sequences) <= fewest * (1.02 if block > 40 else 1.05) + 1


def test_short_pieces_fill_sequences_of_other_partitions(spark, monkeypatch):
    """One partition holds only pieces of 61 % of a sequence, the other only short ones."""
    monkeypatch.setattr(packing, "BLOCK", 500)
    pieces = spark.range(0, 4_000, 1, 2).selectExpr(
        "id as doc_id", "0 as piece", "0L as start", "if(id < 2000, 61L, 39L) as length", "id as ids_crc32")
    rows = packing.pack_pieces(pieces, 100).collect()
    assert len(rows) == 4_000 and len({r.sequence_id for r in rows}) < 2_000 * 1.05


def test_best_fit_fills_exact_gaps():
    bins = packing.best_fit([6, 5, 5, 4, 3, 3, 2, 2], 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(8))


def test_no_dropout_equals_the_library_and_dropout_decodes():
    with open(PIECES, "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_proto=model)
    plain, dropped = piece_dropout.DropoutEncoder(model, 0, 0), piece_dropout.DropoutEncoder(model, 0.3, 5)
    changed = 0
    for i, text in enumerate(scraps(5, 2_000) + ["▁ ▁▁a b", "a  b   c"]):
        ids = plain.encode(text)
        if "▁" not in text:
            assert ids.tolist() == library.encode(text), text
        assert plain.decode(ids) == text
        other = dropped.encode(text, i % 4)
        assert dropped.decode(other) == text
        changed += other.tolist() != ids.tolist()
    assert changed > 500


def test_short_and_long_units_merge_alike():
    with open(PIECES, "rb") as f:
        encoder = piece_dropout.DropoutEncoder(f.read(), 0.2, 3)
    draw = random.Random(7)
    for key in range(200):
        unit = " " + "".join(draw.choices("aaaeinorst", k=draw.randint(0, 60)))
        costs = piece_dropout.MergeCosts(encoder.scores, 0.2, 3, key)
        assert piece_dropout.merge_short(list(unit), costs) == piece_dropout.merge_long(list(unit), costs)


def test_dropout_is_seeded_and_round_trips(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    encode = lambda seed: piece_dropout.encode_with_dropout(docs, PIECES, 0.2, seed)
    one = encode(1)
    assert one.where("not lossless").isEmpty()
    assert one.exceptAll(encode(1)).isEmpty() and not one.exceptAll(encode(2)).isEmpty()
    texts = piece_dropout.decode_pieces(one, PIECES)
    assert texts.exceptAll(docs.select("doc_id", F.coalesce("text", F.lit("")))).isEmpty()


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("x.json", "/a") == os.path.join("/a", "x.json")


def test_smaller_units_do_not_change_the_segmentation():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    by_letters, by_words = (piece_dropout.DropoutEncoder(model, 0.1, 3) for _ in range(2))
    assert by_letters.units is piece_dropout.LETTERS_OR_SIGNS
    by_words.units = piece_dropout.SPACED_WORD
    for text in ["Well, that's it: 3.5 km²...\n\nNext  (line)", "  a²b_1 é́x  ..\n ", "   ", "日本語abc, 12", "_a_ __b"]:
        for key in range(4):
            assert by_letters.encode(text, key).tolist() == by_words.encode(text, key).tolist()


def test_segmentations_grow_with_the_documents(spark):
    """One word in 2,000 documents; a merge is skipped in about its share of them."""
    docs = spark.range(2_000).selectExpr("id as doc_id", "'internationalisation' as text")
    found = piece_dropout.encode_with_dropout(docs, PIECES, 0.2)
    assert found.where("not lossless").isEmpty() and found.select("ids").distinct().count() > 20
    single = piece_dropout.encode_with_dropout(docs.selectExpr("doc_id", "'a' as text"), PIECES, 0.2)
    assert abs(single.where("n_pieces = 1").count() / 2_000 - 0.8) < 0.03


def test_words_merged_together_equal_words_merged_alone():
    with open(PIECES, "rb") as f:
        model = f.read()
    for dropout in (0.0, 0.3, 1.0):
        encoder = piece_dropout.DropoutEncoder(model, dropout, 5)
        keys = list(range(0, 2**63, 2**63 // 300))
        texts = [" ".join(scraps(key % 7, 5)) + " strengthening 日本語" + "long" * (key % 13) for key in keys]
        for key, text, ids in zip(keys, texts, encoder.encode_all(texts, keys), strict=True):
            alone = [i for unit in encoder.units.findall(" " + text) for i in encoder._merged(unit, key)]
            assert ids.tolist() == alone and encoder.encode(text, key).tolist() == alone


def test_every_pair_of_pieces_finds_its_merge():
    with open(PIECES, "rb") as f:
        encoder = piece_dropout.DropoutEncoder(f.read(), 0.1, 0)
    texts = {i: text for text, i in encoder.ids.items()}
    draw = np.random.default_rng(2)
    one, other = (draw.choice(list(texts), 300_000) for _ in range(2))
    table, found = encoder.table, encoder.table.into[encoder.table.find(one, other)]
    assert found.tolist() == [encoder.ids.get(texts[a] + texts[b], -1) for a, b in zip(one.tolist(), other.tolist())]
    one, other = table.keys[:-1] >> 32, table.keys[:-1] & 0xFFFFFFFF
    assert table.find(one, other).tolist() == list(range(len(one)))


def test_newer_letters_are_encoded_as_the_library_does():
    with open(WORD_BPE, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    for char in "\u0c5c\u088f\ua7da\u1c89é中":
        text = f"a{char}b the {char}"
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
