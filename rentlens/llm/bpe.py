"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a text is the one sequence of tokens whose neighbours all "fit": merging the
text of the two tokens alone gives back the same two tokens. So every prefix has exactly one
possible last token. One pass finds it: an automaton lists the tokens that end at each
position, and the one that fits the last token of what stands before it is stored. Following
the stored tokens backwards gives the ids; adding one per step gives the number of tokens of
every prefix.

Texts are cut first where no token can span, and the results of recent pieces are kept, since
words repeat.
"""

from __future__ import annotations

import json
import os
import re
import struct
from operator import itemgetter

import ahocorasick
import numpy as np
import regex
from sentencepiece import SentencePieceProcessor

#: Twice as many results are kept by each worker, of about 200 bytes each.
CACHED_PIECES = 1 << 18
#: How the sentencepiece format writes a space.
SPACE = "\u2581"
#: Where a byte-level tokenizer cuts a text before merging.
BYTE_LEVEL_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack(ids: bytes) -> list[int]:
    """The ids that pack was given."""
    return np.frombuffer(ids, "<u4").tolist()


class PrefixTable:
    """The last token of every prefix of a piece of text.

    tokens: the text of each token that merging can make or start from, by id.
    merges: the rank of each pair of ids that may merge; lower ranks merge first.
    """

    def __init__(self, tokens: dict[int, str], merges: dict[tuple[int, int], int]):
        self.merges = merges
        ids = {text: token for token, text in tokens.items()}
        # For each token, what stood at its right (left) edge while it was being merged, and
        # the rank of the merge that ended it.
        self.right_edges = {t: ((t, float("inf")),) for t in tokens}
        self.left_edges = dict(self.right_edges)
        made = {}
        for (left, right), rank in merges.items():
            made.setdefault((rank, ids[tokens[left] + tokens[right]]), []).append((left, right))
        reachable = {t for t, text in tokens.items() if len(text) == 1}
        for (rank, token), pairs in sorted(made.items()):
            for left, right in pairs:
                if left in reachable and right in reachable and self._fit(left, right, rank):
                    self.right_edges[token] += ((right, rank), *self.right_edges[right][1:])
                    self.left_edges[token] += ((left, rank), *self.left_edges[left][1:])
                    reachable.add(token)
                    break
        self.matches = ahocorasick.Automaton()
        #: For each token, which tokens fit after it, as far as known.
        self.fits: dict[int, dict[int, bool]] = {token: {} for token in reachable}
        self.known_fits = 0
        for token in reachable:
            self.matches.add_word(tokens[token], (token, len(tokens[token]), self.fits[token]))
        self.matches.make_automaton()

    def _fit(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge of a rank below `before` joins the two tokens across their border.

        Of equal merges the leftmost comes first, so one inside the left token precedes one
        across the border, which precedes one inside the right token."""
        for a, a_ends in self.right_edges[left]:
            for b, b_ends in self.left_edges[right]:
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends and rank < before:
                    return False
        return True

    def _learn_fit(self, left: int, right: int) -> bool:
        """Whether the tokens fit, kept for the next time."""
        if self.known_fits >= CACHED_PIECES:
            for known in self.fits.values():
                known.clear()
            self.known_fits = 0
        self.known_fits += 1
        good = self.fits[left][right] = self._fit(left, right)
        return good

    def last_tokens(self, piece: str) -> list[tuple[int, int, dict[int, bool]] | None]:
        """For each prefix from length 1, its last token, that token's length, and what is known to fit after it.

        None where the last character is in no token."""
        last: list[tuple[int, int, dict[int, bool]] | None] = [None] * len(piece)
        found = -1
        for end, match in self.matches.iter(piece):
            if end != found:
                token, size, _ = match
                if size <= end and (before := last[end - size]) is not None:
                    good = before[2].get(token)
                    if good is None:
                        good = self._learn_fit(before[0], token)
                    if not good:
                        continue
                last[end] = match
                found = end
        return last


class _Pieces(dict):
    """Results by piece, computed when missing. When it is full, pieces not used again are dropped."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.earlier = compute, {}

    def __missing__(self, piece):
        if len(self) >= CACHED_PIECES:
            self.earlier = dict(self)
            self.clear()
        found = self.earlier.get(piece)
        if found is None:
            found = self.compute(piece)
        if len(piece) < 100:
            self[piece] = found
        return found


class ByteLevelVocabulary:
    """The ids and bytes of a byte-level vocabulary in the JSON format of public tokenizers."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        # The format writes bytes as printable characters: themselves, or from U+0100 on in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.ids = spec["model"]["vocab"]
        self.merges = spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in text) for text, i in self.ids.items()
                         if all(c in byte_of for c in text)}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, unpack(ids))).decode("utf-8", "replace")


class ByteLevelBpe:
    """Encode with a byte-level vocabulary."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        ids, self.special = vocabulary.ids, vocabulary.special
        tokens = {i: data.decode("latin-1") for i, data in vocabulary.bytes_of.items()
                  if i not in self.special.values()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in vocabulary.merges)
        self.table = PrefixTable(tokens, {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)})
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cuts = regex.compile(BYTE_LEVEL_CUTS)
        # A single space between other characters always starts a new piece.
        self.wide_space = re.compile(r" \s|\s ")
        self.word_space = re.compile(r"(?<=\S) (?=\S)")
        self.later_words = _Pieces(lambda word: self._encode_word(" " + word))

    def _encode_word(self, text: str) -> bytes:
        ids = []
        for piece in self.cuts.findall(text):
            if not piece.isascii():
                piece = piece.encode().decode("latin-1")
            last, at, found = self.table.last_tokens(piece), len(piece) - 1, []
            while at >= 0:
                token, size, _ = last[at]
                found.append(token)
                at -= size
            ids.extend(reversed(found))
        return pack(ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        Special tokens written in the text count as such."""
        parts = self.special_cut.split(text) if self.special_cut else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(pack([self.special[part]]))
            elif part:
                first, *later = self.word_space.split(part) if self.wide_space.search(part) else part.split(" ")
                out += [self._encode_word(first), *map(self.later_words.__getitem__, later)]
        return b"".join(out)


class SentencePieceBpe:
    """Token counts under a BPE model of the sentencepiece format, for a text and all its prefixes.

    Characters that no token holds count as one token for each of their UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i)
                                                        or pieces.is_byte(i) or pieces.is_unused(i))]
        tokens = {i: pieces.id_to_piece(i) for i in usable}
        ids = {text: i for i, text in tokens.items()}
        # Any two neighbours merge whose joined text is a token; tokens of higher score come first.
        merges = {(ids[text[:cut]], ids[text[cut:]]): -pieces.get_score(i) for i, text in tokens.items()
                  for cut in range(1, len(text)) if text[:cut] in ids and text[cut:] in ids}
        self.table = PrefixTable(tokens, merges)
        spanning = any(SPACE in text.lstrip(SPACE) for text in tokens.values())
        # Where no token spans the start of a word, words are counted one by one.
        self.words = re.compile(r"(?s).+" if spanning else f"{SPACE}+[^{SPACE}]*")
        self.cut_at_spaces = not spanning
        #: For each word, without the space before it, the number of tokens of each of its prefixes.
        self.by_word = _Pieces(lambda word: self._prefixes(SPACE + word))

    def _prefixes(self, word: str) -> bytes | list[int]:
        """The number of tokens of each prefix of a word, from length 0; in one byte each if they fit."""
        counts = [0]
        for end, match in enumerate(self.table.last_tokens(word)):
            if match is None:
                counts.append(counts[-1] + len(word[end].encode()))
            else:
                counts.append(counts[end + 1 - match[1]] + 1)
        return bytes(counts) if max(counts) < 256 else counts

    def _by_word(self, text: str) -> list[bytes | list[int]]:
        """The prefix counts of every word of a text."""
        if not text:
            return []
        if self.cut_at_spaces and "  " not in text and text[0] != " " and text[-1] != " " and SPACE not in text:
            return list(map(self.by_word.__getitem__, text.split(" ")))
        marked = SPACE + text.replace(" ", SPACE)
        return [self.by_word[word[1:]] for word in self.words.findall(marked)]

    def size(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens of a text, and the length of its longest prefix of at most `budget` tokens."""
        words = self._by_word(text)
        total = sum(map(itemgetter(-1), words))
        if total <= budget:
            return total, len(text)
        # The space that the format puts before a text is no character of it.
        end, before = len(text) + 1, total
        for counts in reversed(words):
            before -= counts[-1]
            end -= len(counts) - 1
            if before < budget:
                fitting = next((size for size in range(len(counts) - 1, 0, -1) if before + counts[size] <= budget), 0)
                if fitting:
                    return total, end + fitting - 1
        return total, 0

    def count(self, text: str) -> int:
        """The number of tokens of a text; 0 for an empty one."""
        return sum(map(itemgetter(-1), self._by_word(text)))

    def longest_prefix(self, text: str, budget: int) -> int:
        """The length in characters of the longest prefix of at most `budget` tokens."""
        return self.size(text, budget)[1]

    def prefix_counts(self, text: str) -> list[int]:
        """The number of tokens of every prefix of a text, from length 0 to the whole."""
        counts = [0]
        for word in self._by_word(text):
            before = counts[-1]
            counts.extend(before + n for n in word[1:])
        # The space that the format puts before a text is no character of it.
        return [0, *counts[2:]]


def read_definition(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from folder or else from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
