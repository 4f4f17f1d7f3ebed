"""Word pieces made in merge rounds agree with the public library, odd texts included."""

import random

from sentencepiece import SentencePieceProcessor

from rentlens.llm.bpe import read_definition
from rentlens.llm.merge_rounds import PieceEncoder, decode_pieces, encode_pieces

MODEL = read_definition("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
PARTS = ["a", "b", "e", "th", " ", "  ", "\n", "\t", "é", "ß", "中", "🙂", "1", "23", "..", "</s>", "<unk>", "<0x0A>",
         "\x00", "▁", "\x85", "aaaa", "----", "er", "in", "ing", "\r\n", "　", " the", "tion"]


def odd_texts():
    rng = random.Random(7)
    letters = "etaoinshrdlucmfw"
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 15))) for _ in range(4000)] + [
        "a" * 20000, "ab" * 9000, " " * 5000, "é" * 9000, "The end. " * 3000,
        "".join(rng.choice(letters) for _ in range(20000))]


def test_ids_and_text_match_the_library():
    encoder, texts = PieceEncoder(MODEL), odd_texts()
    for text, ids in zip(texts, encoder.encode(texts)):
        ids = ids.tolist()
        assert ids == LIBRARY.encode(text), text[:50]
        assert encoder.decode(ids) == LIBRARY.decode(ids)


def test_any_ids_decode_like_the_library():
    encoder, rng = PieceEncoder(MODEL), random.Random(3)
    for _ in range(2000):
        ids = [rng.randrange(300) if rng.random() < 0.4 else rng.randrange(32000) for _ in range(6)]
        assert encoder.decode(ids) == LIBRARY.decode(ids), ids


def test_tables_keep_every_row(spark):
    rows = [(1, "Hello  world", "x"), (2, None, "y"), (3, "", None), (None, "pieces", "z"), (1, "Hello  world", "x"),
            (5, "word " * 6000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_pieces(docs, MODEL)
    found = sorted((r.doc_id or 0, r.n_tokens, r.ids) for r in encoded.collect())
    expected = sorted((i or 0, len(ids), ids) for i, text, _ in rows for ids in [LIBRARY.encode(text or "", add_eos=True)])
    assert found == expected
    decoded = decode_pieces(encoded, MODEL, keep=("n_tokens",)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == sorted((i or 0, text or "") for i, text, _ in rows)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
