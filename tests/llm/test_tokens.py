"""Encoding, decoding and counting agree with the public tokenizer libraries, odd texts included."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentlens.llm import tokens
from rentlens.llm.bpe import ByteLevelBpe, ByteLevelVocabulary, SentencePieceBpe, read_definition

PARTS = ["a", "b", "e", "th", " ", "  ", "\n", "\t", "'s", "'ll", "é", "ß", "中", "🙂", "1", "23", "!!",
         "..", "<|endoftext|>", "</s>", " ", "　", "\x00", "▁", "\x85", "A", "aaaa", "----",
         "er", "in", "ing", "\r\n", "_", "²", "Ⅷ", "<0x0A>", "<unk>", " the", "tion"]
BYTE_LEVEL = read_definition("byte_bpe_50k.json")
PIECES = read_definition("piece_bpe_32k.model")


def random_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 15))) for _ in range(count)] + [
        "a" * 20000, "ab" * 9000, " " * 5000, "é" * 9000, "The end. " * 3000]


def test_ids_and_text_match_the_library():
    vocabulary, library = ByteLevelVocabulary(BYTE_LEVEL), Tokenizer.from_str(BYTE_LEVEL.decode())
    encoder = ByteLevelBpe(vocabulary)
    for text in random_texts(4000):
        expected = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert vocabulary.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_known_fits_are_kept_by_token_and_bounded(monkeypatch):
    monkeypatch.setattr("rentlens.llm.bpe.CACHED_PIECES", 50)
    encoder, library = ByteLevelBpe(ByteLevelVocabulary(BYTE_LEVEL)), Tokenizer.from_str(BYTE_LEVEL.decode())
    for text in random_texts(200)[:200]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert sum(len(known) for known in encoder.table.fits.values()) <= 50


def test_counts_of_all_prefixes_match_the_library():
    counter, library = SentencePieceBpe(PIECES), SentencePieceProcessor(model_proto=PIECES)
    for text in random_texts(4000):
        assert counter.count(text) == len(library.encode(text))
    for text in random_texts(150)[:150]:
        counts = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
        assert counter.prefix_counts(text) == counts
        for budget in (0, 1, 4, 9):
            longest = max(end for end, n in enumerate(counts) if n <= budget)
            assert counter.longest_prefix(text, budget) == longest


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "Hello  world", "x"), (2, None, "y"), (3, "", None), (None, "tokens", "z"), (1, "Hello  world", "x"),
            (5, "word " * 6000, "long")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_tables_keep_every_row_and_survive_odd_ones(docs):
    encoded = tokens.encode_texts(docs, BYTE_LEVEL)
    decoded = tokens.decode_ids(encoded, BYTE_LEVEL, keep=("n_tokens",)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == sorted(
        (r.doc_id or 0, r.text or "") for r in docs.collect())
    counted = {r.doc_id: r for r in tokens.count_tokens(docs, PIECES, budget=4096).collect()}
    assert counted[2].n_tokens == counted[3].n_tokens == 0
    library = SentencePieceProcessor(model_proto=PIECES)
    assert counted[5].n_tokens == len(library.encode("word " * 6000)) > 4096
    assert len(library.encode(("word " * 6000)[:counted[5].chars_in_budget])) <= 4096


def test_empty_table(docs):
    assert tokens.encode_texts(docs.limit(0), BYTE_LEVEL).count() == 0
    assert tokens.count_tokens(docs.limit(0), PIECES, 10).count() == 0
