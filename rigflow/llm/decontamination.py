"""Find benchmark passages in training texts with an FM-index per shard of texts.

The words of the benchmark items are numbered.  Each task gathers texts into shards and indexes
them: the runs of benchmark words, joined by a separator.  (A word that no item holds cannot lie
in a common passage, so it only ends a run.)  All phrases of the benchmark are then searched
backwards through the ranks of a wavelet tree over the Burrows-Wheeler transform, and their
places are read off from sampled suffix positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Words of a phrase; an item with fewer words is one phrase.
PHRASE_WORDS = 10
#: Words in the index of one shard (a longer text is a shard of its own), and rows between sampled suffixes.
SHARD_WORDS = 1 << 20
SAMPLE_EVERY = 16
#: Bytes of benchmark text that a task holds at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20

_NOT_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
_SEPARATOR = 1


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; every non-ASCII character counts as a letter."""
    return (text or "").encode().lower().translate(_NOT_WORDS).split()


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the last word must be the only smallest one."""
    size, bits = len(words), max(int(words.max()).bit_length(), 1)
    depth = max(1, 62 // bits)
    key = np.zeros(size, np.int64)
    for k in range(depth):
        key <<= bits
        key[: max(size - k, 0)] |= words[k:]
    order = np.argsort(key, kind="stable")
    rank = np.empty(size, np.int64)
    while True:
        ordered = key[order]
        group = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        rank[order] = group
        if group[-1] == size - 1:
            return order
        # Only suffixes that still share their rank need a longer look.
        shared = np.zeros(size + 1, bool)
        shared[1:-1] = group[1:] == group[:-1]
        open_ = shared[:-1] | shared[1:]
        places = np.flatnonzero(open_)
        suffixes = order[places]
        beyond = np.where(suffixes + depth < size, rank[np.minimum(suffixes + depth, size - 1)] + 1, 0)
        later = rank[suffixes] * (size + 1) + beyond
        resorted = np.argsort(later, kind="stable")
        order[places] = suffixes[resorted]
        key = rank * (size + 1)
        key[suffixes] = later
        depth *= 2


class WaveletTree:
    """Ranks over a sequence of numbers, one level per bit."""

    def __init__(self, sequence: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(largest.bit_length(), 1) - 1, -1, -1):
            bit = (sequence >> shift & 1).astype(bool)
            ones = np.zeros(len(sequence) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.levels.append((shift, ones, len(sequence) - int(ones[-1])))
            sequence = np.concatenate([sequence[~bit], sequence[bit]])

    def descend(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where `place` moves to at the bottom on the way of `number`; differences are ranks."""
        for shift, ones, zeros in self.levels:
            before = ones[place]
            place = np.where(number >> shift & 1, zeros + before, place - before)
        return place

    def read(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at some places, and where these places move to at the bottom."""
        number = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            before = ones[place]
            bit = ones[place + 1] > before
            number |= bit.astype(place.dtype) << shift
            place = np.where(bit, zeros + before, place - before)
        return number, place


class FMIndex:
    """Backward search over a sequence of word numbers (1 or more, the separator being 1)."""

    def __init__(self, words: np.ndarray):
        words = np.concatenate([words, [0]])
        order = suffix_order(words)
        largest = int(words.max())
        self.tree = WaveletTree(words[order - 1], largest)
        counts = np.bincount(words, minlength=largest + 2)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.bottom = self.tree.descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = sampled
        self.sample_row = np.cumsum(sampled) - 1
        self.samples = order[sampled]
        self.size, self.largest = len(words), largest

    def _step(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.first[number] + self.tree.descend(number, place) - self.bottom[number]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes (from, to) that begin with each phrase; one phrase per line, padded left with 0."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            number = phrases[alive, column]
            high[alive[number > self.largest]] = 0
            alive = alive[(number > 0) & (number <= self.largest)]
            number = phrases[alive, column]
            low[alive], high[alive] = self._step(number, low[alive]), self._step(number, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in some rows: step back through the text to a sampled one."""
        position, steps = np.zeros(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            there = self.sampled[rows]
            position[waiting[there]] = self.samples[self.sample_row[rows[there]]] + steps
            waiting, rows = waiting[~there], rows[~there]
            number, place = self.tree.read(rows)
            rows = self.first[number] + place - self.bottom[number]
            steps += 1
        return position


@dataclass
class Benchmark:
    """Numbered words, distinct phrases (padded left with 0) and the items that hold each phrase."""

    numbers: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    phrase_of: np.ndarray
    item_of: np.ndarray
    items: list

    @staticmethod
    def of(rows: Iterable[tuple], phrase_words: int = PHRASE_WORDS) -> "Benchmark":
        numbers: dict[bytes, int] = {}
        phrases: dict[tuple, int] = {}
        pairs, items = set(), {}
        for item, text in rows:
            words = [numbers.setdefault(word, len(numbers) + 2) for word in split_words(text)]
            for start in range(max(1, len(words) - phrase_words + 1) if words else 0):
                phrase = phrases.setdefault(tuple(words[start : start + phrase_words]), len(phrases))
                pairs.add((phrase, items.setdefault(item, len(items))))
        table = np.zeros((len(phrases), phrase_words), np.int64)
        for phrase, row in phrases.items():
            table[row, phrase_words - len(phrase) :] = phrase
        links = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return Benchmark(numbers, table, (table > 0).sum(axis=1), links[:, 0], links[:, 1], list(items))

    def shortest(self) -> int:
        return int(self.lengths.min()) if len(self.lengths) else 1 << 30


def _search_shard(benchmark: Benchmark, texts: list[tuple[int, np.ndarray]]) -> list[tuple[list[dict], list]]:
    """For each text (number of words, word numbers with 0 for others): merged hit spans and items."""
    least = benchmark.shortest()
    parts, places, owners = [], [], []
    for number, (_, words) in enumerate(texts):
        known = np.concatenate([[0], words > 0, [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(known))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= least:
                parts += [words[start:end], [_SEPARATOR]]
                places += [np.arange(start, end), [-1]]
                owners.append(np.full(end - start + 1, number))
    found: list[tuple[list[dict], list]] = [([], []) for _ in texts]
    if not parts:
        return found
    place, owner = np.concatenate(places), np.concatenate(owners)
    index = FMIndex(np.concatenate(parts).astype(np.int64))
    low, high = index.search(benchmark.phrases)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    position = index.locate(rows)
    edges = np.zeros(len(place) + 1, np.int64)
    np.add.at(edges, position, 1)
    np.add.at(edges, position + benchmark.lengths[phrase], -1)
    borders = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)))
    for start, end in zip(borders[::2], borders[1::2]):
        found[owner[start]][0].append({"start": int(place[start]), "end": int(place[end - 1]) + 1})
    hits = np.unique(owner[position] * len(benchmark.phrases) + phrase)
    text, phrase = hits // len(benchmark.phrases), hits % len(benchmark.phrases)
    begin = np.searchsorted(benchmark.phrase_of, phrase)
    many = np.searchsorted(benchmark.phrase_of, phrase, "right") - begin
    link = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin, many)
    for pair in np.unique(np.repeat(text, many) * len(benchmark.items) + benchmark.item_of[link]):
        found[pair // len(benchmark.items)][1].append(benchmark.items[pair % len(benchmark.items)])
    return found


def _search_block(documents: DataFrame, rows: list, item_type: T.DataType, phrase_words: int, id_column: str, text_column: str, shard_words: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(Benchmark.of(rows, phrase_words))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        documents.schema[id_column], T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(item_type)),
    ])
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        number = benchmark.numbers.get

        def finished() -> pa.RecordBatch:
            spans, items = zip(*_search_shard(benchmark, texts))
            columns = (ids, [count for count, _ in texts], spans, items)
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, arrow)], schema=arrow)

        ids, texts, waiting = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                words = split_words(text.as_py())
                numbers = np.fromiter((number(word, 0) for word in words), np.int32, len(words))
                ids.append(key.as_py())
                texts.append((len(words), numbers))
                waiting += len(words)
                if waiting >= shard_words:
                    yield finished()
                    ids, texts, waiting = [], [], 0
        if ids:
            yield finished()

    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(search, schema)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text: str = "text", shard_words: int = SHARD_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where each document repeats `phrase_words` consecutive words of a benchmark item.

    Columns: the id, n_words, `spans` (from word, to word before; merged and in order; what to cut to
    clean the text) and `items` (distinct ids of the items found).  An item with fewer words counts as
    one phrase; null or empty texts and items match nothing.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("words")).filter("words is not null")
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    item_type = items.schema["item"].dataType
    found = [
        _search_block(documents, items.filter(F.expr(f"pmod(xxhash64(item, words), {blocks}) = {block}")).collect() if blocks > 1 else items.collect(), item_type, phrase_words, id_column, text_column, shard_words)
        for block in range(blocks)
    ]
    if blocks == 1:
        return found[0]
    merged = """aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<start: bigint, end: bigint>>), (done, next) ->
        if(size(done) > 0 and element_at(done, -1).end >= next.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, next.end)))),
           concat(done, array(next))))"""
    return reduce(DataFrame.unionAll, found).groupBy(id_column).agg(
        F.first("n_words").alias("n_words"), F.expr(merged).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
