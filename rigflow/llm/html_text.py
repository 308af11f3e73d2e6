"""Extract the main text of web pages with a recurrent labeller of their blocks.

A page is cut into leaf blocks.  Each block becomes a vector of hashed tag-path parts (tags, classes
and ids of its containers) and hashed words; a bidirectional LSTM reads the vectors of the whole page
in order and says of each block whether it is part of the article.

There are no labelled pages.  The labeller learns from pages whose containers say what they hold
(`article`, `nav`, `class="comments"` ...), and from the same blocks laid out anew in containers of
other common names and orders, so that it knows more layouts than the pages at hand have.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.texts import map_text_groups

#: Hashed dimensions of the tag path and of the words, and units of each direction of the LSTM.
PATH_SIZE = 96
WORD_SIZE = 32
UNITS = 20
#: Pages to learn from, and the longest of them in characters; both bound what the fit holds.
SAMPLE_PAGES = 200
LONGEST_SAMPLE = 100_000
FIT_STEPS = 400
BATCH_PAGES = 32

#: Elements that do not break a block, that have no end tag, and whose content is not text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
NOT_TEXT = set("iframe noscript object script style svg template textarea title".split())
#: An opening tag of these ends an open one of the same kind.
SELF_CLOSING = set("dd dt li option p td th tr".split())

#: Containers of articles and of everything else, by their usual tags and names.
MAIN_NAMES = ["article", "main", "div.content", "div.article-body", "div.post", "div.post-content", "section.entry", "div.entry-content", "div.story", "div.text", "div.main-content", "section.body"]
OTHER_NAMES = [
    "nav", "header", "footer", "aside", "form", "menu", "dialog", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.breadcrumb", "section.comments", "div.comment", "ol.comment-list",
    "div.consent", "div.cookie", "div.cookie-notice", "div.disclaimer", "div.footer", "div.header", "div.login", "div.menu", "ul.menu", "div.nav", "div.navbar", "div.navigation", "div.newsletter", "div.notice",
    "div.popup", "div.promo", "div.related", "div.replies", "div.search", "div.share", "div.sidebar", "div.social", "div.sponsored", "div.subscribe", "div.toolbar", "div.widget",
]

_PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*>|([^<]+|<)""", re.DOTALL)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z0-9]+")

#: Names of containers that may hold anything.
NEUTRAL_NAMES = ["div", "div.page", "div.wrap", "div.container", "div.row", "div.col", "section", "div.inner", "div.site", "div.layout"]

Block = tuple[tuple[str, ...], str]


def _containers(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join("".join(found) for found in _NAME.findall(attributes)) if attributes else ""
    return (tag, *(f".{word}" for word in _WORD.findall(names.lower())))


def page_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order: their containers (tags and `.words` of classes and ids) and their text.

    Character references are decoded, and white space becomes single spaces.  Scripts, styles,
    comments and blocks without text are left out.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((tuple(part for _, parts in open_ for part in parts), text))

    place = 0
    while part := _PART.match(page, place):
        place = part.end()
        end, tag, attributes, text = part.groups()
        if text:
            pieces.append(text)
            continue
        tag = (tag or "").lower()
        if not tag:
            continue
        if tag in NOT_TEXT and not end:
            close = re.compile(f"</{tag}\\b[^>]*>", re.IGNORECASE).search(page, place)
            place = close.end() if close else len(page)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            finish()
        if end:
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == tag), None)
            if depth is not None:
                del open_[depth:]
        elif tag not in VOID:
            if tag in SELF_CLOSING and any(name == tag for name, _ in open_[-4:]):
                del open_[max(k for k, (name, _) in enumerate(open_) if name == tag) :]
            open_.append((tag, _containers(tag, attributes)))
    finish()
    return blocks


def _name_parts(name: str) -> tuple[str, ...]:
    tag, _, words = name.partition(".")
    return (tag, *(f".{word}" for word in _WORD.findall(words)))


_MAIN_PARTS = {part for name in MAIN_NAMES for part in _name_parts(name)} - {"div", "section"}
_OTHER_PARTS = {part for name in OTHER_NAMES for part in _name_parts(name)} - {"div", "section", "ul", "ol", ".list"} | {"head"}


def container_label(path: tuple[str, ...]) -> int | None:
    """1 for a block in an article, 0 for one in another named container, None if its containers do not say."""
    if _OTHER_PARTS.intersection(path):
        return 0
    return 1 if _MAIN_PARTS.intersection(path) else None


def lay_out(blocks: list[Block], labels: list[int], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The same article among other blocks, in containers of names and in an order drawn at random."""
    article = [(path[-1:], text) for (path, text), label in zip(blocks, labels) if label]
    others = [text for (_, text), label in zip(blocks, labels) if not label] or ["..."]

    def draw(names: list[str]) -> tuple[str, ...]:
        """A name, or one with the words of a second one: `div.post` and `div.text` make `div.post.text`."""
        first, second = (_name_parts(str(name)) for name in random.choice(names, 2))
        return first + (second[1:] if random.random() < 0.4 else ())

    outer = ("html", "body") + tuple(part for _ in range(random.integers(0, 3)) for part in _name_parts(str(random.choice(NEUTRAL_NAMES))))
    parts: list[list[tuple[Block, int]]] = []
    for name in [draw(OTHER_NAMES) for _ in range(random.integers(2, 9))]:
        inner = [(), ("p",), ("ul", "li"), ("div",), ("div", "p")][random.integers(5)]
        # Notices and comments may be as long as paragraphs.
        texts = [str(random.choice(others if random.random() < 0.6 or not article else [text for _, text in article])) for _ in range(random.integers(1, 6))]
        parts.append([((outer + name + inner, text), 0) for text in texts])
    name = draw(MAIN_NAMES)
    main = [((outer + name + tail, text), 1) for tail, text in article]
    within = random.random() < 0.4
    before = int(random.integers(0, len(parts) + 1))
    if within and parts and main:
        # An advert or a form in the middle of the article.
        cut, odd = int(random.integers(0, len(main) + 1)), parts.pop(0)
        main[cut:cut] = [((outer + name + path[len(outer) :], text), 0) for (path, text), _ in odd]
    laid = [item for part in parts[:before] for item in part] + main + [item for part in parts[before:] for item in part]
    return [block for block, _ in laid], [label for _, label in laid]


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One vector per block: hashed containers, hashed words, and the logarithm of the number of words."""
    vectors = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, (path, text) in zip(vectors, blocks):
        for part in path:
            row[crc32(part.encode()) % PATH_SIZE] = 1
        words = text.encode().lower().split()
        counts = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE, minlength=WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / len(words)
        row[-2], row[-1] = np.log1p(len(words)) / 5, 1
    return vectors


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _read(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one LSTM direction over (step, page, vector) inputs, and what the way back needs."""
    steps, pages, _ = inputs.shape
    state = cell = np.zeros((pages, UNITS), np.float32)
    states, trace = np.zeros((steps, pages, UNITS), np.float32), []
    split = inputs.shape[2]
    ahead = inputs @ weights[:split]
    for step in range(steps):
        gates = ahead[step] + state @ weights[split:]
        enter, forget, leave = np.split(_sigmoid(gates[:, : 3 * UNITS]), 3, axis=1)
        fresh = np.tanh(gates[:, 3 * UNITS :])
        keep = mask[step][:, None]
        new = (forget * cell + enter * fresh) * keep
        shown = np.tanh(new)
        trace.append((enter, forget, leave, fresh, cell, shown, state))
        cell, state = new, leave * shown * keep
        states[step] = state
    return states, trace


def _read_back(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, trace: list, slopes: np.ndarray) -> np.ndarray:
    """Gradient of one direction's weights, given the gradients of its states."""
    split = inputs.shape[2]
    gradient = np.zeros_like(weights)
    by_state = by_cell = np.zeros((inputs.shape[1], UNITS), np.float32)
    for step in range(len(trace) - 1, -1, -1):
        enter, forget, leave, fresh, cell, shown, state = trace[step]
        keep = mask[step][:, None]
        by_state = (by_state + slopes[step]) * keep
        by_cell = (by_cell + by_state * leave * (1 - shown**2)) * keep
        by_gates = np.concatenate(
            [by_cell * fresh * enter * (1 - enter), by_cell * cell * forget * (1 - forget), by_state * shown * leave * (1 - leave), by_cell * enter * (1 - fresh**2)], axis=1
        )
        gradient[:split] += inputs[step].T @ by_gates
        gradient[split:] += state.T @ by_gates
        by_state, by_cell = by_gates @ weights[split:].T, by_cell * forget
    return gradient


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    inputs, mask = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages)), np.float32)
    for number, page in enumerate(pages):
        inputs[: len(page), number], mask[: len(page), number] = page, 1
    return inputs, mask


@dataclass
class BlockLabeller:
    """Weights of both directions and of the output."""

    ahead: np.ndarray
    back: np.ndarray
    output: np.ndarray

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the chance of every block to belong to the article."""
        inputs, mask = _stack(pages)
        states = np.concatenate([_read(inputs, mask, self.ahead)[0], _read(inputs[::-1], mask[::-1], self.back)[0][::-1]], axis=2)
        scores = _sigmoid(states @ self.output[:-1] + self.output[-1])
        return [scores[: len(page), number] for number, page in enumerate(pages)]


def fit_block_labeller(pages: list[str], seed: int = 3) -> BlockLabeller:
    """Fit on pages whose containers tell articles from the rest, and on new layouts of their blocks."""
    random = np.random.default_rng(seed)
    known = []
    for page in pages:
        blocks = page_blocks(page)
        labels = [container_label(path) for path, _ in blocks]
        if 1 in labels:
            known.append((blocks, [label or 0 for label in labels]))
    size = PATH_SIZE + WORD_SIZE + 2
    weights = [random.normal(0, 0.1, (size + UNITS, 4 * UNITS)).astype(np.float32) for _ in range(2)] + [np.zeros(2 * UNITS + 1, np.float32)]
    moments = [(np.zeros_like(one), np.zeros_like(one)) for one in weights]
    for step in range(1, FIT_STEPS + 1 if known else 1):
        batch = [known[k] if random.random() < 0.2 else lay_out(*known[k], random) for k in random.integers(0, len(known), BATCH_PAGES)]
        # Long articles repeat themselves; their first and last blocks show how they begin and end.
        batch = [(blocks[:40] + blocks[-40:], labels[:40] + labels[-40:]) if len(blocks) > 80 else (blocks, labels) for blocks, labels in batch]
        inputs, mask = _stack([block_vectors(blocks) for blocks, _ in batch])
        # Half of the pages hide their words, for pages in other languages.
        inputs[:, random.random(BATCH_PAGES) < 0.5, PATH_SIZE:-2] = 0
        truth = np.zeros_like(mask)
        for number, (_, labels) in enumerate(batch):
            truth[: len(labels), number] = labels
        (first, first_trace), (second, second_trace) = _read(inputs, mask, weights[0]), _read(inputs[::-1], mask[::-1], weights[1])
        states = np.concatenate([first, second[::-1]], axis=2)
        miss = (_sigmoid(states @ weights[2][:-1] + weights[2][-1]) - truth) * mask / mask.sum()
        slopes = miss[:, :, None] * weights[2][:-1]
        gradients = [
            _read_back(inputs, mask, weights[0], first_trace, slopes[:, :, :UNITS]),
            _read_back(inputs[::-1], mask[::-1], weights[1], second_trace, slopes[::-1, :, UNITS:]),
            np.append(np.einsum("sp,spu->u", miss, states), miss.sum()).astype(np.float32),
        ]
        for one, (mean, square), gradient in zip(weights, moments, gradients):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            one -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller(*weights)


def sample_pages(pages: DataFrame, html_column: str = "html", count: int = SAMPLE_PAGES, longest: int = LONGEST_SAMPLE) -> list[str]:
    """Pages to learn from: at most `count`, none over `longest` characters, picked by a hash of their text."""
    fitting = pages.filter(F.length(html_column) <= longest).select(F.xxhash64(html_column).alias("code"), F.col(html_column).alias("html"))
    # The hashes are picked before any page is fetched: a task sends the Spark driver hashes alone, however many tasks there are.
    picked = [row[0] for row in fitting.select("code").orderBy("code").limit(count).collect()]
    found = dict(fitting.filter(F.col("code").isin(picked)).groupBy("code").agg(F.min("html")).collect())
    return [found[code] for code in picked]


def extract_text(pages: DataFrame, labeller: BlockLabeller, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The id and `text` of every page: the blocks of its article, one per line.  A null or empty page has none."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(group: list[str]) -> list[tuple]:
        blocks = [page_blocks(page) for page in group]
        texts = [""] * len(group)
        # Pages of like length are read side by side.
        order = sorted((number for number, found in enumerate(blocks) if found), key=lambda number: len(blocks[number]))
        for start in range(0, len(order), 64):
            part = order[start : start + 64]
            for number, chances in zip(part, shared.value.chances([block_vectors(blocks[number]) for number in part])):
                texts[number] = "\n".join(text for (_, text), chance in zip(blocks[number], chances) if chance >= 0.5)
        return [(text,) for text in texts]

    return map_text_groups(pages, id_column, html_column, lambda: extract, "text string")
