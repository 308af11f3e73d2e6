"""Byte-level BPE encoding and decoding of texts.

A text is cut into pieces by a split pattern and each piece is merged on its own: again
and again the pair of neighbouring parts with the lowest rank, the leftmost one among
equals, becomes one part.  A segment tree over the byte positions of the piece holds that
minimum, so a merge costs a few logarithmic updates and a piece of n bytes costs
O(n log n), however long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.texts import map_text_groups

#: How a text is cut into pieces before merging: contractions, then words, numbers and signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: About how many pieces, and words, a task remembers, and the longest piece (in bytes) that is merged side by side with others.
CACHED_STRINGS = 250_000
LONGEST_SHORT = 64

_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece."""
    size = len(piece)
    leaves = 1 << max(size - 2, 0).bit_length()
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    find = ranks.get
    # A leaf holds rank and start of the pair that begins there, a node the smaller of its children.
    pairs = [find(piece[start : start + 2], _NO_RANK) << 32 | start for start in range(size - 1)]
    tree = [_NO_PAIR] * leaves + pairs + [_NO_PAIR] * (leaves - len(pairs))
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] < _NO_PAIR:
        start = tree[1] & 0xFFFFFFFF
        gone = after[start]
        end = after[start] = after[gone]
        changes = []
        if end < size:
            before[end] = start
            changes.append((gone, _NO_PAIR))
            changes.append((start, find(piece[start : after[end]], _NO_RANK) << 32 | start))
        else:
            changes.append((start, _NO_PAIR))
            if gone < leaves:
                changes.append((gone, _NO_PAIR))
        if start:
            left = before[start]
            changes.append((left, find(piece[left:end], _NO_RANK) << 32 | left))
        for place, value in changes:
            node = leaves + place
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class PieceMerger:
    """Merges many short pieces side by side: their segment trees are the rows of one array."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        joined = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs, self.joined = np.array(sorted(joined), np.int64).reshape(-1, 2).T.copy()

    def _pair_keys(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Rank and start of neighbouring parts, for the trees' leaves."""
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.joined[place] << 32 | start, _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        packed: list[bytes] = [b""] * len(pieces)
        by_leaves: dict[int, list[int]] = {}
        for number, piece in enumerate(pieces):
            if piece in self.ranks:
                packed[number] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONGEST_SHORT:
                packed[number] = array("I", merge_piece(piece, self.ranks)).tobytes()
            else:
                by_leaves.setdefault(1 << (len(piece) - 1).bit_length(), []).append(number)
        for leaves, numbers in by_leaves.items():
            for number, ids in zip(numbers, self._merge_rows([pieces[number] for number in numbers], leaves)):
                packed[number] = ids
        return packed

    def _merge_rows(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        count, none = len(pieces), _NO_RANK
        size = np.fromiter(map(len, pieces), np.int64, count)
        part = self.single[np.frombuffer(b"".join(piece.ljust(leaves + 1, b"\0") for piece in pieces), np.uint8)].reshape(count, leaves + 1)
        part[np.arange(leaves + 1) >= size[:, None]] = none
        tree = np.full((count, 2 * leaves), _NO_PAIR, np.int64)
        tree[:, leaves:] = self._pair_keys(part[:, :-1], part[:, 1:], np.arange(leaves))
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        # Flat views: an entry of row r is at r * width + place.
        parts, trees = part.reshape(-1), tree.reshape(-1)
        after = np.tile(np.arange(1, leaves + 2), count)
        before = np.tile(np.arange(-1, leaves), count)
        row = np.arange(count)
        while len(row := row[trees[row * 2 * leaves + 1] < _NO_PAIR]):
            root, line = row * 2 * leaves, row * (leaves + 1)
            lowest = trees[root + 1]
            token, start = lowest >> 32, lowest & 0xFFFFFFFF
            gone = after[line + start]
            end = after[line + gone]
            after[line + start], before[line + end], parts[line + start], parts[line + gone] = end, start, token, none
            left = before[line + start]
            left = np.where(left < 0, start, left)
            trees[root + leaves + left] = self._pair_keys(parts[line + left], token, left)
            trees[root + leaves + gone] = _NO_PAIR
            trees[root + leaves + start] = self._pair_keys(token, parts[line + end], start)
            nodes = [leaves + left, leaves + start, leaves + gone]
            for _ in range(leaves.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    child = root + 2 * node
                    trees[root + node] = np.minimum(trees[child], trees[child + 1])
        alive = part < none
        ids = part[alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(alive.sum(axis=1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their packed ids.

    Under the standard pattern a single space between two other characters always begins a piece.
    So texts are first cut at single spaces, and the ids of known words are looked up with all
    their signs; only texts with other white space around spaces are cut by the pattern throughout.
    """
    split = regex.compile(pattern).findall
    merger = PieceMerger(ranks)

    def split_word(word: str) -> list[str]:
        """Pieces of a word with a space before it; most words are letters and perhaps a sign."""
        if word.isalpha():
            return [" " + word]
        if word[-1] in ".,:;!?" and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return split(" " + word)

    known_pieces: dict[str, bytes] = {}
    known_words: dict[str, bytes] = {}

    def learn_pieces(lists: Iterable[list[str]]) -> None:
        if len(known_pieces) > CACHED_STRINGS:
            known_pieces.clear()
        new = [piece for piece in set().union(*lists) if piece not in known_pieces]
        known_pieces.update(zip(new, merger.merge([piece.encode() for piece in new])))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known_words) > CACHED_STRINGS:
            known_words.clear()
        cut = [text.split(" ") if pattern == SPLIT_PATTERN else [""] for text in texts]
        uneven = {number for number, words in enumerate(cut) if "" in words or any(map(str.isspace, {word[0] for word in words} | {word[-1] for word in words}))}
        first = {number: split(words.pop(0)) for number, words in enumerate(cut) if number not in uneven}
        whole = {number: split(texts[number]) for number in uneven}
        new = [word for word in set().union(*(words for number, words in enumerate(cut) if number not in uneven)) if word not in known_words]
        pieces = [split_word(word) for word in new]
        learn_pieces([*pieces, *first.values(), *whole.values()])
        find = known_pieces.__getitem__
        known_words.update((word, b"".join(map(find, parts))) for word, parts in zip(new, pieces))
        return [
            b"".join(map(find, whole[number])) if number in uneven else b"".join([*map(find, first[number]), *map(known_words.__getitem__, words)])
            for number, words in enumerate(cut)
        ]

    return encode


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The id and `token_ids` of every text: little-endian unsigned 32-bit ids, one after another.

    Strings that look like special tokens are encoded as ordinary text.  A null or empty
    text has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode = text_encoder(shared.value, pattern)
        return lambda texts: [(ids,) for ids in encode(texts)]

    return map_text_groups(documents, id_column, text_column, make, "token_ids binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """The columns of `encoded` and `decoded`, the bytes that the ids stand for (empty for null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: data for data, rank in shared.value.items()}.__getitem__
        for column in batches:
            yield column.map(lambda packed: b"".join(map(token, memoryview(packed).cast("I"))) if packed else b"")

    return encoded.withColumn("decoded", decoded(ids_column))
