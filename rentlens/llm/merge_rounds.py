"""Encode texts as a sentencepiece BPE model does, merging all words at the same time.

The characters of many words stand in one flat array, cut into segments that no token spans. Each
round finds the pair of the lowest rank in every segment, merges it wherever it stands, and closes
the gaps, until no segment holds a pair that may merge. Words repeat, so each worker keeps what it
found for recent ones.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rentlens.llm.rows import map_texts, register_cache

#: Results kept by each worker, of about 150 bytes each.
CACHED_WORDS = 1 << 19
#: Characters of text that are encoded together; a longer text stands alone.
CHARACTERS_AT_ONCE = 1 << 21
#: How the format writes a space.
SPACE = "▁"
NEVER = np.iinfo(np.int32).max
codecs.register_error("one_each", lambda error: ("\ufffd" * (error.end - error.start), error.end))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class PieceEncoder:
    """A BPE model of the sentencepiece format with a byte for each character that no token holds."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        size = len(pieces)
        special = [i for i in range(size) if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)]
        byte_ids = [i for i in range(size) if pieces.is_byte(i)]
        normal = sorted(set(range(size)) - {*special, *byte_ids})
        texts = {i: pieces.id_to_piece(i) for i in normal}
        ids = {text: i for i, text in texts.items()}
        self.end = pieces.eos_id()
        self.byte_id = np.array([pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.bytes_of = {i: text.replace(SPACE, " ").encode() for i, text in texts.items()}
        self.bytes_of |= {int(i): bytes([b]) for b, i in enumerate(self.byte_id)} | dict.fromkeys(special, b"")
        self.bytes_of[pieces.unk_id()] = " ⁇ ".encode()
        self.after_space = {i for i, text in texts.items() if text[0] == SPACE}

        # Equal scores share a rank; of these the leftmost pair merges first.
        self.rank_of = np.full(size, NEVER, np.int32)
        self.rank_of[normal] = np.unique([-pieces.get_score(i) for i in normal], return_inverse=True)[1]
        self.size = size
        pairs = sorted((ids[text[:cut]] * size + ids[text[cut:]], i) for text, i in ids.items()
                       for cut in range(1, len(text)) if text[:cut] in ids and text[cut:] in ids)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        # A token that merges on only later than it was made may be made everywhere at once. Others may
        # grow before the next is made, so of those within reach of each other the leftmost goes first.
        soonest = np.full(size, NEVER, np.int32)
        for part in (self.pairs // size, self.pairs % size):
            np.minimum.at(soonest, part, self.rank_of[self.merged])
        self.hasty = soonest <= self.rank_of
        self.reach = 2 * max(map(len, ids))
        single = sorted((ord(text), i) for text, i in ids.items() if len(text) == 1)
        self.characters, self.symbols = np.array(single, np.int64).reshape(-1, 2).T.copy()
        self.neighbours = np.unique([(ord(a) << 32) + ord(b) for text in ids for a, b in zip(text, text[1:])])
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of symbols makes, or NEVER."""
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[place] == key, self.rank_of[self.merged[place]], NEVER)

    def _merge_rounds(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge all segments to the end; last marks the last symbol of each.

        Returns an id for each place, or -1 where a symbol went into one before it."""
        result, place = np.full(len(symbols), -1), np.arange(len(symbols))
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), NEVER)
        rank[last] = NEVER
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(rank, starts)
            done = np.repeat(best == NEVER, lengths)
            if done.any():
                result[place[done]] = symbols[done]
                symbols, place, rank, last = (part[~done] for part in (symbols, place, rank, last))
                lengths, best = lengths[best < NEVER], best[best < NEVER]
                if not len(symbols):
                    break
            segment = np.repeat(np.arange(len(best)), lengths)
            at = np.flatnonzero(rank == best[segment])
            made = self.merged[np.searchsorted(self.pairs, symbols[at] * self.size + symbols[at + 1])]
            # Of pairs that share a symbol, every second one from the left merges.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            alone = (np.diff(at, prepend=-self.reach) >= self.reach) | (np.diff(segment[at], prepend=-1) > 0)
            hasty = np.isin(segment[at], segment[at[self.hasty[made]]])
            chosen = ((np.arange(len(at)) - run) % 2 == 0) & (alone | ~hasty)
            at, made = at[chosen], made[chosen]
            symbols[at], last[at] = made, last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, place, rank, last = (part[keep] for part in (symbols, place, rank, last))
            at = at - np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                rank[left] = np.where(last[left], NEVER, self._rank(symbols[left], symbols[right]))
        return result

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers. Words hold SPACE for each space."""
        codes, lengths = _codes("".join(words)), np.array([len(word) for word in words])
        found = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        known = self.characters[found] == codes
        # Characters without a token stand as their UTF-8 bytes.
        extra = np.where(known, 0, (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF))
        char = np.repeat(np.arange(len(codes)), extra + 1)
        later = np.arange(len(char)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
        bits = codes[char] >> 6 * (extra[char] - later)
        byte = np.where(later > 0, 0x80 | bits & 0x3F, np.array([0, 0xC0, 0xE0, 0xF0])[extra[char]] | bits)
        symbols = np.where(known[char], self.symbols[found[char]], self.byte_id[np.where(known[char], 0, byte)])

        ends = np.cumsum(np.add.reduceat(extra + 1, np.cumsum(lengths) - lengths))
        last = np.append(~np.isin((codes[char[:-1]] << 32) + codes[char[1:]], self.neighbours), True)
        last[ends - 1] = True
        result = self._merge_rounds(symbols, last)
        kept = result >= 0
        cuts = np.cumsum(kept)[ends - 1] * 4
        data = result[kept].astype("<i4").tobytes()
        return [data[start:end] for start, end in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without a begin or end id. Empty texts have none."""
        # A word starts with its spaces; no token spans the end of a word and the next space.
        split = [self._words(text) if text else [] for text in texts]
        missing = list({word for words in split for word in words}.difference(self.known))
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known = {}
            missing = list({word for words in split for word in words})
        if missing:
            self.known.update(zip(missing, self.encode_words([SPACE + word for word in missing])))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        return found

    @staticmethod
    def _words(text: str) -> list[str]:
        """A text's words, each without the one space before it."""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return words
        joined, spaces = [], ""
        for word in words:
            if word:
                joined.append(spaces + word)
                spaces = ""
            else:
                spaces += SPACE
        return joined + ([spaces[1:]] if spaces else [])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; begin and end ids have none. Each byte that is part of no character becomes U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "one_each")
        first = next((i for i in ids if self.bytes_of[i]), None)
        return text[1:] if first in self.after_space else text


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    """Built once per worker process."""
    register_cache(_encoder.cache_clear)
    return PieceEncoder(model)


def _portions(texts: Iterable[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > CHARACTERS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  end_id: bool = True) -> DataFrame:
    """The token ids of every text: id, n_tokens and ids, with the model's end id last if end_id.

    model is the content of a sentencepiece BPE model. NULL and empty texts have no ids but the
    end id. Repeated rows are encoded each; other columns are ignored. Row by row, without a shuffle.
    """
    def run(texts: Iterable[str]) -> Iterator[tuple]:
        encoder = _encoder(model)
        for portion in _portions(texts):
            for ids in encoder.encode(portion):
                ids = np.append(ids, np.int32(encoder.end)) if end_id else ids
                yield len(ids), ids

    return map_texts(docs, run, "n_tokens long, ids array<int>", id_col, text_col)


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The text of every row's ids, the inverse of encode_pieces; NULL ids give an empty text.

    The columns in keep are passed on."""
    def run(rows: Iterable[np.ndarray]) -> Iterator[tuple]:
        encoder = _encoder(model)
        for ids in rows:
            yield (encoder.decode(ids.tolist()),)

    return map_texts(encoded, run, "text string", id_col, ids_col, keep)
