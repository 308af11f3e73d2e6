"""Join texts whose word n-gram sets are similar (Jaccard), with a size-aware heavy-light join.

Two similar sets agree on most of their elements, so they must agree on one of the few rarest
ones: that is how candidates are found.  Small (light) sets enumerate the pairs of their rarest
elements and meet where a pair is equal, which hardly ever happens by chance.  For large (heavy)
sets that would be too many pairs; they scan the lists of all sets that hold one of their rarest
elements.  The size at which lists become cheaper than pairs is worked out from the lists' lengths.

In a short list every two sets are looked at, and only those whose sizes and places in the order still
allow the similarity are compared.  A long list is scanned in two steps.  First every set is compared
with the list's first set, its hub, and linked sets become one component.  Then only sets of different
components that met at a hub are compared with each other.  A large group of near copies is thereby
closed in one linear step.

Sets are compared by a short parity sketch before their elements are looked at.  Each bit tells whether an
odd number of elements fell on it, so two sketches never differ in more bits than their sets differ in
elements: no similar pair is lost, and nearly all others go without their elements being moved.  Large
sets would fill the short sketch evenly; they have a second one with at least a bit for every element.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.llm.members import drop_members, split_members
from rigflow.llm.texts import map_texts
from rigflow.session import materialize

#: Words of an n-gram and percentage of similarity from which two texts are near duplicates.
NGRAM_WORDS = 5
SIMILAR_PERCENT = 80
#: Hash buckets in which elements are counted to tell common from rare ones.
COUNT_BITS = 17

#: Sets of a list up to which every two of them are looked at.
SHORT_LIST = 8
#: Bits of the short parity sketch that every set has.  Sets with more elements also have a long one.
PARITY_BITS = 2048

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit codes of a text's word n-grams (lower-cased A-Z, split at ASCII white space).

    A text with fewer words is one n-gram; a text without words has none.
    """
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64)
    size = min(words, len(codes))
    count = len(codes) - size + 1 if size else 0
    grams = codes[:count].copy()
    for step in range(1, size):
        grams = (grams ^ grams >> np.uint64(29)) * _MIX ^ codes[step : step + count]
    return np.unique((grams ^ grams >> np.uint64(32)) * _MIX)


@dataclass
class ElementOrder:
    """A total order of elements, rare ones first, and the largest number of rare elements that are paired."""

    counts: np.ndarray
    light_prefix: int

    @staticmethod
    def of(documents: DataFrame, words: int, id_column: str, text_column: str) -> "ElementOrder":
        """Count all elements of all texts in hash buckets; common elements stand out from their bucket's usual load."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 << COUNT_BITS, np.int64)
            for batch in batches:
                for text in batch.column(0):
                    np.add.at(total, _bucket(ngram_set(text.as_py() or "", words)), 1)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "elements"])

        rows = documents.select(text_column).mapInArrow(count, "bucket long, elements long").groupBy("bucket").agg(F.sum("elements").alias("elements")).toPandas()
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        counts[rows["bucket"]] = rows["elements"]
        # Elements that come alone fill buckets evenly (variance = mean); lists of n elements make the ratio n.
        # Common elements only lift single buckets above the usual load, so the spread is taken below it.
        usual = np.median(counts)
        below = counts[counts < usual]
        length = max(1.0, float(((below - usual) ** 2).mean() / usual)) if len(below) and usual else 1.0
        # p rare elements make p (p + 1) / 2 pairs with one more, or p lists of that length to scan.
        return ElementOrder(counts, int(2 * length - 1))

    def rarest(self, elements: np.ndarray, count: int) -> np.ndarray:
        return elements[np.lexsort((elements, self.counts[_bucket(elements)]))[:count]]


def _bucket(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def parity_sketch(elements: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """For every bit (a power of two of them), whether an odd number of elements fell on it."""
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def long_parity_sketch(elements: np.ndarray) -> np.ndarray | None:
    """A sketch with at least as many bits as the set has elements; none where the short one has that."""
    return parity_sketch(elements, 1 << (len(elements) - 1).bit_length()) if len(elements) > PARITY_BITS else None


def may_be_similar(percent: int) -> str:
    """Condition on the sizes and sketches of two sets `x` and `y`; all similar sets meet it."""
    differing = " + ".join(f"bit_count(x.parity[{k}] ^ y.parity[{k}])" for k in range(PARITY_BITS // 64))
    # Of two long sketches the longer one is folded to the length of the other.
    width = "least(size(x.long_parity), size(y.long_parity))"
    x, y = (f"aggregate(sequence(k, size({side}.long_parity) - 1, {width}), 0L, (word, j) -> word ^ {side}.long_parity[j])" for side in "xy")
    differing_long = f"aggregate(sequence(0, {width} - 1), 0, (bits, k) -> bits + bit_count({x} ^ {y}))"
    most = f"{100 - percent} * (x.size + y.size)"
    return f"{100 + percent} * ({differing}) <= {most} and (x.long_parity is null or y.long_parity is null or {100 + percent} * {differing_long} <= {most})"


def prefix_size(size: int, percent: int) -> int:
    """How many of its rarest elements a set must show so that every similar set shares at least one."""
    return size - -(-percent * size // 100) + 1


def signatures(elements: np.ndarray, order: ElementOrder, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys at which a set meets every set that is similar but not equal: pairs of rare elements, and rare elements in order."""
    size = len(elements)
    count = prefix_size(size, percent)
    pairs = singles = elements[:0]
    if 100 * size < percent * (size + 1):
        return pairs, singles
    if count <= order.light_prefix:
        shown = np.sort(order.rarest(elements, count + 1))
        first, second = np.triu_indices(len(shown), 1)
        pairs = (shown[first] ^ shown[second] >> np.uint64(31)) * _MIX ^ shown[second]
    # A set that may be similar to a heavy one also goes into the lists.
    if prefix_size(100 * size // percent, percent) > order.light_prefix:
        singles = order.rarest(elements, count)
    return pairs, singles


def similar_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) for all nodes of a table of edges `a`, `b`.

    Every round takes the smallest component among the neighbours and then follows it to that
    node's own component, so distances shrink fast.
    """
    both = materialize(edges.select(F.col("a").alias("node"), F.col("b").alias("next")).union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("component")), "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("next"), "component"), "next").groupBy("node").agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        jump = closer.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        step = materialize(closer.join(jump, "component", "left").select("node", F.coalesce("beyond", "component").alias("component"), "was"), "components")
        labels = step.select("node", "component")
        if step.filter("component <> was").isEmpty():
            return labels


def _elements_of(texts: DataFrame, pairs: DataFrame, words: int, halves: bool) -> DataFrame:
    """`node` and `elements` (whole codes or their upper halves) of the texts in some pairs, and of a few others that pass the same filter."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted, _ = split_members(texts, "node", nodes)
    if halves:
        return map_texts(wanted, "node", "text", lambda: lambda text: ((ngram_set(text, words) >> np.uint64(32)).astype(np.uint32).view(np.int32),), "elements array<int>")
    return map_texts(wanted, "node", "text", lambda: lambda text: (ngram_set(text, words).view(np.int64),), "elements array<long>")


def _similar_pairs(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs `a`, `b` of texts whose sets are similar, compared by all their elements.

    Halves of the codes settle nearly all pairs.  Different codes with equal halves are rare (one pair in
    four thousand has one, among a thousand elements each), so they can only mislead where a few elements
    decide; such pairs are compared again by whole codes.
    """

    def compare(some: DataFrame, halves: bool) -> DataFrame:
        elements = materialize(_elements_of(texts, some, words, halves), "elements")
        both = some.join(elements.withColumnRenamed("node", "a"), "a").alias("x").join(elements.alias("y"), F.expr("x.b = y.node"))
        surplus = f"{100 + percent} * size(array_intersect(x.elements, y.elements)) - {percent} * (size(x.elements) + size(y.elements))"
        return both.select("a", "b", F.expr(surplus).alias("surplus"), F.expr("greatest(size(x.elements), size(y.elements))").alias("larger"))

    # Far more elements than ever agree by chance, within a set or between two.
    doubt = f"{100 + percent} * (2 + larger / 2000 + larger / 2147483648D * larger)"
    compared = materialize(compare(pairs, halves=True).filter(f"surplus >= - {doubt}").select("a", "b", F.expr(f"surplus <= {doubt}").alias("doubtful")), "links")
    sure, doubtful = compared.filter("not doubtful").select("a", "b"), compared.filter("doubtful").select("a", "b")
    if doubtful.isEmpty():
        return sure
    return materialize(sure.union(compare(doubtful, halves=False).filter("surplus >= 0").select("a", "b")), "links")


def jaccard_join(documents: DataFrame, words: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts that are linked by similar n-gram sets.

    Two texts are linked when their sets have at least `percent` % of all their elements in common.
    Columns: the id, `n_shingles` (set size) and `component_id` (smallest id reachable by links, the
    text itself included).  Texts without words are linked with nothing.  Ids must be distinct.
    """
    texts = documents.select(F.col(id_column).alias("node"), F.col(text_column).alias("text"))
    order = texts.sparkSession.sparkContext.broadcast(ElementOrder.of(texts, words, "node", "text"))

    def describe():
        def row(text: str) -> tuple:
            elements = ngram_set(text, words)
            whole = xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None
            return len(elements), whole, parity_sketch(elements), long_parity_sketch(elements), *(keys.view(np.int64) for keys in signatures(elements, order.value, percent))

        return row

    sets = materialize(map_texts(texts, "node", "text", describe, "size long, whole binary, parity array<long>, long_parity array<long>, pairs array<long>, singles array<long>"), "sets")
    # Equal sets are one class; only the first text of a class looks for others.
    classes = sets.filter("whole is not null").groupBy("whole").agg(F.min(F.struct("node", "size")).alias("first"), F.count("*").alias("members"))
    later = materialize(sets.select("node").join(classes.select("first.node"), "node", "left_anti"), "later")
    firsts = drop_members(sets.filter("node is not null"), "node", later)
    postings = firsts.select("node", "size", F.posexplode("singles").alias("place", "key")).union(firsts.select("node", "size", F.lit(0), F.explode("pairs")))
    # Most elements are in one set only, so counting them first would move as much as the lists themselves.
    of_key = Window.partitionBy("key")
    listed = materialize(postings.select("*", F.min("node").over(of_key).alias("hub"), F.count("*").over(of_key).alias("members")).filter("members > 1"), "lists")

    fitting = f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    # The rarest common element of two similar sets leaves enough others behind it in both of them.
    room = f"{100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"
    pair = F.col("x.node").alias("a"), F.col("y.node").alias("b")
    short = listed.filter(f"members <= {SHORT_LIST}")
    met = materialize(listed.filter(f"members > {SHORT_LIST}").groupBy("hub", "node", "size").agg(F.min("place").alias("place")), "met")
    hubs = met.filter("hub = node")
    candidates = materialize(
        short.alias("x").join(short.alias("y"), F.expr(f"x.key = y.key and x.node < y.node and {fitting} and {room}")).select(*pair)
        .union(met.alias("x").join(hubs.alias("y"), F.expr(f"x.hub = y.hub and x.node <> y.node and {fitting} and {room}")).select(*pair))
        .distinct(),
        "candidates",
    )
    sketches = sets.select("node", "size", "parity", "long_parity")
    near = may_be_similar(percent)
    compared, _ = split_members(sketches, "node", candidates.select(F.explode(F.array("a", "b")).alias("node")))
    first = candidates.join(compared.withColumnRenamed("node", "a"), "a")
    close = materialize(first.alias("x").join(compared.alias("y"), F.expr(f"x.b = y.node and {near}")).select("a", "b"), "close")
    links = _similar_pairs(texts, close, words, percent)
    labels = similar_components(links)

    placed = met.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("hub")
    open_ = materialize(placed.join(mixed, "hub", "left_semi").filter("node <> hub").select("hub", "node", "place", "component"), "open")
    compared, _ = split_members(sketches, "node", open_.select("node"))
    open_ = open_.join(compared, "node")
    close = open_.alias("x").join(open_.alias("y"), F.expr(f"x.hub = y.hub and x.component < y.component and {fitting} and {room} and {near}"))
    close = materialize(close.select(*pair).distinct(), "close")
    if not close.isEmpty():
        labels = similar_components(links.union(_similar_pairs(texts, close, words, percent)))

    of_class = classes.join(labels, F.col("first.node") == labels["node"], "left").select("whole", F.coalesce("component", "first.node").alias("component_id"))
    alone = sets.filter("whole is null").select(F.col("node").alias(id_column), F.col("size").alias("n_shingles"), F.col("node").alias("component_id"))
    return sets.join(of_class, "whole").select(F.col("node").alias(id_column), F.col("size").alias("n_shingles"), "component_id").unionAll(alone)
