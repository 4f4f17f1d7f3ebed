"""Encode, decode and count the tokens of whole documents.

All three work row by row, without a shuffle. The vocabulary file's content travels to each
task, so workers need no copy of the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from rentlens.llm.bpe import ByteLevelBpe, ByteLevelVocabulary, SentencePieceBpe
from rentlens.llm.rows import map_texts, register_cache


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> ByteLevelBpe:
    """Built once per worker process."""
    register_cache(_encoder.cache_clear)
    return ByteLevelBpe(ByteLevelVocabulary(definition))


@lru_cache(maxsize=2)
def _vocabulary(definition: bytes) -> ByteLevelVocabulary:
    """Built once per worker process."""
    register_cache(_vocabulary.cache_clear)
    return ByteLevelVocabulary(definition)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> SentencePieceBpe:
    """Built once per worker process."""
    register_cache(_counter.cache_clear)
    return SentencePieceBpe(model)


def encode_texts(docs: DataFrame, definition: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token ids of every text: id, n_tokens, and ids as little-endian unsigned 32-bit integers.

    definition is the content of a byte-level vocabulary in JSON. Special tokens written in a
    text count as such; none are added. NULL and empty texts have no tokens. Repeated rows are
    encoded each; other columns are ignored.
    """
    def run(texts: Iterable[str]) -> Iterator[tuple]:
        encoder = _encoder(definition)
        for text in texts:
            ids = encoder.encode(text)
            yield len(ids) // 4, ids

    return map_texts(docs, run, "n_tokens long, ids binary", id_col, text_col)


def decode_ids(encoded: DataFrame, definition: bytes, id_col: str = "doc_id",
               ids_col: str = "ids", keep: tuple[str, ...] = ()) -> DataFrame:
    """The text of every row's ids, the inverse of encode_texts; NULL ids give an empty text.

    Special tokens stay in the text. The columns in keep are passed on.
    """
    def run(rows: Iterable[bytes]) -> Iterator[tuple]:
        vocabulary = _vocabulary(definition)
        for ids in rows:
            yield (vocabulary.decode(ids),)

    return map_texts(encoded, run, "text string", id_col, ids_col, keep)


def count_tokens(docs: DataFrame, model: bytes, budget: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size every text in tokens and find where it would have to end to fit a budget.

    model is the content of a sentencepiece BPE model. Returns the id, n_bytes (UTF-8),
    n_tokens, and chars_in_budget: the length in characters of the longest prefix of at most
    `budget` tokens, read from the prefix counts. NULL and empty texts have no tokens.
    """
    def run(texts: Iterable[str]) -> Iterator[tuple]:
        counter = _counter(model)
        for text in texts:
            yield len(text.encode()), *counter.size(text, budget)

    return map_texts(docs, run, "n_bytes long, n_tokens long, chars_in_budget long", id_col, text_col)
