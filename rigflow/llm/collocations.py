"""Phrases of two or three words that occur together far more often than their parts let expect.

All phrases are counted in one suffix tree over the words of the corpus, cut off at three words below its
root.  The tree never exists as a whole.  Its prefixes (the words above a subtree) are dealt to groups that fit
one task's memory; a prefix with too many suffixes for one group, judged by a sample of texts, is extended by
its next word.  The leaves, the first three words of every suffix, are counted chunk by chunk and sent to the
group of their prefix.  Each group builds its subtrees by itself and reads the count of every phrase from the
leaves below it.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.session import materialize, ship_code

#: Fewest occurrences of a phrase, phrases reported per language, and the share (in percent) of a phrase's
#: occurrences that lie in a longer phrase from which on only the longer one is reported.
FEWEST_OCCURRENCES, REPORTED, CONTAINED_PERCENT = 10, 2000, 50
#: Language of texts without one.
NO_LANGUAGE = "und"
#: Words at which the suffixes of one group start: some 50 MB.
GROUP_WORDS = 1_000_000
#: Words that are counted together; twice as many must have numbers of _BITS bits.
CHUNK_WORDS = 1_000_000
_BITS = 21
#: Texts by which the sizes of prefixes are judged.  They decide on the balance of groups only.
SAMPLED_TEXTS = 4000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))


class Leaves:
    """Suffixes of the words of one language, cut off after three words: numbers of the words, 0 for none, and counts."""

    def __init__(self, lang: str, names: list[bytes], words: np.ndarray, counts: np.ndarray):
        self.lang, self.names, self.words, self.counts = lang, names, words, counts

    def pack(self) -> tuple[bytes, int]:
        """The leaves with only the words they hold, compressed, and the size before compression."""
        used, words = np.unique(self.words, return_inverse=True)
        names = b" ".join([self.names[k] for k in used])
        data = np.array([len(names), len(self.counts)], np.int64).tobytes() + np.vstack([words.reshape(3, -1), self.counts]).astype(np.int32).tobytes() + names
        return pa.compress(data, "zstd", asbytes=True), len(data)

    @staticmethod
    def unpack(lang: str, packed: list[tuple[bytes, int]]) -> Leaves:
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[b""] = 0
        parts = []
        for data, size in packed:
            data = pa.decompress(data, size, "zstd", asbytes=True)
            length, count = np.frombuffer(data, np.int64, 2)
            names = data[size - length :].split(b" ")
            columns = np.frombuffer(data, np.int32, 4 * count, 16).reshape(4, -1)
            known = np.fromiter(map(numbers.__getitem__, names), np.int64, len(names))
            parts.append(np.vstack([known[columns[:3]], columns[3:]]))
        columns = np.concatenate(parts, axis=1)
        return Leaves(lang, list(numbers), columns[:3], columns[3])

    def nodes(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """For prefixes of one, two and three words: the numbers of the words, and how often they occur."""
        codes, counts, words = np.zeros(len(self.counts), np.int64), self.counts, self.words
        for depth in range(3):
            inside = words[depth] > 0
            codes, counts, words = codes[inside], counts[inside], words[:, inside]
            _, places, codes = np.unique(codes << 32 | words[depth], return_index=True, return_inverse=True)
            yield list(words[: depth + 1, places]), np.bincount(codes, counts, len(places)).astype(np.int64)


class _Chunk:
    """Word numbers of some texts of one language: 0 ends a piece, a negative number starts no suffix."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"\n"] = 0
        self.words = array("q")

    def leaves(self, lang: str) -> Leaves:
        words = np.append(np.frombuffer(self.words, np.int64), [0, 0])
        first, (second, third) = words[:-2], np.abs([words[1:-1], words[2:]])
        codes = (first << 2 * _BITS | second << _BITS | np.where(second > 0, third, 0))[first > 0]
        codes, counts = np.unique(codes, return_counts=True)
        return Leaves(lang, [b"", *list(self.numbers)[1:]], np.array([codes >> shift & (1 << _BITS) - 1 for shift in (2 * _BITS, _BITS, 0)]), counts)


def _count_leaves(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[Leaves]:
    """The leaves of all texts (language, text), chunk by chunk."""
    chunks: dict[str, _Chunk] = defaultdict(_Chunk)
    waiting = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = list(filter(None, text.as_py().translate(_CLEAN).replace(b"\n", b" \n ").split(b" ")))
            for start in range(0, len(words), chunk_words):
                chunk, end = chunks[lang], start + chunk_words
                chunk.words.extend(map(chunk.numbers.__getitem__, words[start:end]))
                chunk.words.extend([-chunk.numbers[word] for word in words[end : end + 2]] + [0])
                waiting += min(chunk_words, len(words) - start)
                if waiting >= chunk_words:
                    yield from (chunk.leaves(lang) for lang, chunk in chunks.items())
                    chunks.clear()
                    waiting = 0
    yield from (chunk.leaves(lang) for lang, chunk in chunks.items())


def _phrases(leaves: Leaves, words: list[np.ndarray]) -> pa.Array:
    names = pa.array(leaves.names, pa.binary()).cast(pa.string())
    return pc.binary_join_element_wise(*(names.take(pa.array(numbers)) for numbers in words), " ")


def _list_nodes(chunk_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in _count_leaves(batches, chunk_words):
            for size, (words, counts) in enumerate(leaves.nodes(), 1):
                yield pa.RecordBatch.from_arrays([pa.array([leaves.lang] * len(counts), pa.string()), _phrases(leaves, words), pa.array([size] * len(counts), pa.int32()), pa.array(counts)], ["lang", "phrase", "size", "n"])

    return run


def _deal_leaves(groups: int, extended: set[tuple[str, str]], chunk_words: int):
    """Leaves packed by the group of their prefix: the first word, or more words where that prefix is `extended`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in _count_leaves(batches, chunk_words):
            codes = np.array([crc32(name) for name in leaves.names], np.uint64)
            numbers = {name: number for number, name in enumerate(leaves.names)}
            wide = [[numbers.get(word, -1) for word in phrase.encode().split(b" ")] for lang, phrase in extended if lang == leaves.lang]
            first, second, third = leaves.words
            longer = np.isin(first, [words[0] for words in wide if len(words) == 1])
            longest = longer & np.isin(first << 32 | second, [words[0] << 32 | words[1] for words in wide if len(words) == 2 and min(words) > 0])
            mixed = codes[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(crc32(leaves.lang.encode()))
            for follower, taken in ((second, longer), (third, longest)):
                mixed = np.where(taken, (mixed ^ mixed >> np.uint64(29) ^ codes[follower]) * np.uint64(0xBF58476D1CE4E5B9), mixed)
            dealt = (mixed >> np.uint64(33)).astype(np.int64) % groups
            order = np.argsort(dealt, kind="stable")
            places = np.append(np.flatnonzero(np.diff(dealt[order], prepend=-1)), len(order))
            packed = [Leaves(leaves.lang, leaves.names, leaves.words[:, part], leaves.counts[part]).pack() for part in (order[start:end] for start, end in zip(places, places[1:]))]
            if packed:
                data, sizes = zip(*packed)
                yield pa.RecordBatch.from_arrays([pa.array(dealt[order[places[:-1]]], pa.int32()), pa.array([leaves.lang] * len(data)), pa.array(data, pa.binary()), pa.array(sizes)], ["group", "lang", "leaves", "size"])

    return run


def _read_subtrees(fewest: int, extended: set[tuple[str, str]]):
    """Counts of the phrases of each group, those of extended prefixes in parts, and its words as the empty phrase."""

    def read(lang: str, packed: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
        leaves = Leaves.unpack(lang, packed)
        split = pa.array([phrase for other, phrase in extended if other == lang], pa.string())
        yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "size": pa.array([0], pa.int32()), "n": [int(leaves.counts.sum())]})
        for size, (words, counts) in enumerate(leaves.nodes(), 1):
            kept = counts >= fewest
            if size < 3 and len(split):
                kept |= pc.is_in(_phrases(leaves, words), split).to_numpy(zero_copy_only=False)
            count = int(kept.sum())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * count, pa.string()), _phrases(leaves, [numbers[kept] for numbers in words]), pa.array([size] * count, pa.int32()), pa.array(counts[kept])], ["lang", "phrase", "size", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, packed = None, []
        for batch in batches:
            for number, lang, data, size in zip(*(column.to_pylist() for column in batch.columns)):
                if group != (number, lang):
                    if packed:
                        yield from read(group[1], packed)
                    group, packed = (number, lang), []
                packed.append((data, size))
        if packed:
            yield from read(group[1], packed)

    return run


def count_phrases(texts: DataFrame, fewest: int = FEWEST_OCCURRENCES, chunk_words: int = CHUNK_WORDS, group_words: int = GROUP_WORDS) -> DataFrame:
    """`lang`, `phrase`, `size` in words and `n` of every phrase of up to three words that occurs `fewest` times or more.

    `texts` has `lang` and `text` (binary), neither null.  The empty phrase of size 0 stands for all words of a language.
    """
    ship_code()
    nodes = "lang string, phrase string, size int, n long"
    share = min(1.0, SAMPLED_TEXTS / max(1, texts.count()))
    sampled = materialize(texts.sample(share, seed=1).mapInArrow(_list_nodes(chunk_words), nodes).filter("size < 3").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")), "prefixes")
    words = (sampled.filter("size = 1").agg(F.sum("n")).first()[0] or 0) / share
    groups = max(1, round(words / group_words))
    # At most four first words and four pairs for each group.
    extended = {(row["lang"], row["phrase"]) for row in sampled.filter(F.col("n") > max(1.0, words * share / groups / 4)).select("lang", "phrase").collect()} if groups > 1 else set()
    packed = texts.mapInArrow(_deal_leaves(groups, extended, chunk_words), "group int, lang string, leaves binary, size long")
    dealt = packed.repartitionById(groups, "group").sortWithinPartitions("group", "lang")
    return dealt.mapInArrow(_read_subtrees(fewest, extended), nodes).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= fewest) | (F.col("size") == 0))


def mine_collocations(
    documents: DataFrame, fewest: int = FEWEST_OCCURRENCES, reported: int = REPORTED, contained_percent: int = CONTAINED_PERCENT,
    text_column: str = "text", lang_column: str = "lang", chunk_words: int = CHUNK_WORDS, group_words: int = GROUP_WORDS,
) -> DataFrame:
    """The phrases of each language that are most tightly bound.

    A phrase lies within one piece of a text, between punctuation marks or line ends; A to Z count as lower
    case.  With `a` occurrences of the phrase, `l` of the part before a cut and `r` of the part behind it, its
    `score` is a * a / (l * r) in millionths, rounded down, at the cut where that is lowest (the first of
    equal ones).  Phrases that mostly occur inside a longer one are left out.  Returns `lang`, `rank` (by score,
    then `a`, then phrase), `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`.  Null texts
    have no words; a null language is `und`.
    """
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).cast("binary").alias("text")).filter("text is not null")
    counts = materialize(count_phrases(texts, fewest, chunk_words, group_words), "phrases")

    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    parts = counts.filter("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = phrases.selectExpr("*", "explode(sequence(1, size - 1)) as cut")
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', cut) as before", "substring_index(phrase, ' ', cut - size) as behind")
    cuts = cuts.join(parts.selectExpr("lang", "part as before", "n as l"), ["lang", "before"]).join(parts.selectExpr("lang", "part as behind", "n as r"), ["lang", "behind"])
    # Decimals of 38 digits hold the products of counts below 10^15.
    score = "(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.expr(f"struct({score} as score, cut, l, r)")).alias("lowest"))

    inner = phrases.filter("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr("array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))")).alias("phrase"))
    held = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(held, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {contained_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    words = counts.filter("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
