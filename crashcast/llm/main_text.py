"""The main text of web pages, without menus, adverts, notices, comments and the like.

A page is read into its blocks: leaf elements that hold text, in page order.  A small
bidirectional LSTM reads the sequence and judges every block.  It sees the names on the
block's path (elements, classes, ids), its words by hash, its length, punctuation and
share of links, and through its two directions the whole page around the block.  It is
trained on made-up pages of many layouts (:mod:`crashcast.llm.page_layouts`).
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm import page_layouts

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img", "picture"}
#: Elements whose text is never shown as part of a page's text.
UNSEEN = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "audio", "video",
          "select", "textarea", "button"}
#: A new element of the first kind closes an open one of its own kind, unless one of the second lies between.
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters of its text inside links


def names_of(tag: str, attributes: Sequence[tuple[str, str | None]]) -> tuple[str, ...]:
    """An element's own name and the words of its class, id and role."""
    marks = " ".join(value for name, value in attributes if value and name in ("class", "id", "role"))
    return (tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", marks).lower()))


class BlockReader(HTMLParser):
    """Collects the blocks of a page; unclosed and stray tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.unseen: list[str] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            # The two innermost elements say most, so their names stand for themselves once more.
            near = [f"~{name}" for _, names in self.open[-2:] for name in names]
            path = tuple(dict.fromkeys([name for _, names in self.open for name in names] + near))
            self.blocks.append(Block(path, text, self.linked))
        self.parts, self.linked = [], 0

    def close_open(self, tag: str, unless: set[str] = frozenset()) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.end_block()
                del self.open[place:]
                return
            if self.open[place][0] in unless:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
        elif tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.close_open("p", {"table", "td", "th"})
            if tag in ITEMS:
                self.close_open(tag, ITEMS[tag])
            self.end_block()
            if tag not in VOID:
                self.open.append((tag, names_of(tag, attributes)))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:  # an empty one hides nothing
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end_block()
            self.close_open(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 1024, 32, 6
INPUTS = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
HIDDEN = 16
BLOCKS_AT_ONCE = 20_000


def _hashes(words: Sequence[str], size: int) -> list[int]:
    return [zlib.crc32(word.encode("utf-8", "surrogatepass")) % size for word in words]


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    vector[_hashes(path, PATH_SIZE)] = 1
    return vector


def text_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Hashed words (their mean) and shape of each block's text."""
    out = np.zeros((len(blocks), WORD_SIZE + SHAPE_SIZE), np.float32)
    for row, block in zip(out, blocks):
        words = block.text.lower().split()
        row[:WORD_SIZE] = np.bincount(_hashes(words, WORD_SIZE), minlength=WORD_SIZE) / len(words)
        size = len(block.text)
        row[WORD_SIZE:] = (np.log(size) / 5, np.log(len(words)) / 5, min(1.0, block.linked / size), block.text[-1] in ".!?:…\"»”",
                           sum(map(block.text.count, ".,;")) / len(words), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One direction of the LSTM over many pages at once, longest page first."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray, backwards: bool) -> None:
        order = np.argsort(-lengths, kind="stable")
        starts, self.lengths = starts[order], lengths[order]
        active = np.searchsorted(-self.lengths, -np.arange(int(self.lengths[0]) if len(order) else 0), side="left")
        first, self.step = (starts + self.lengths - 1, -1) if backwards else (starts, 1)
        self.places = [first[:k] + self.step * t for t, k in enumerate(active)]

    def forward(self, given: np.ndarray, recurrent: np.ndarray) -> np.ndarray:
        """Hidden state at every block; keeps what :meth:`backward` needs."""
        pages = len(self.lengths)
        h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        self.gates, self.cell, self.out = np.empty_like(given), np.empty((len(given), HIDDEN), np.float32), np.empty((len(given), HIDDEN), np.float32)
        for at in self.places:
            z = given[at] + h[:len(at)] @ recurrent
            gates = np.concatenate([_sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])], axis=1)
            i, f, o, g = np.split(gates, 4, axis=1)
            c[:len(at)] = f * c[:len(at)] + i * g
            h[:len(at)] = o * np.tanh(c[:len(at)])
            self.gates[at], self.cell[at], self.out[at] = gates, c[:len(at)], h[:len(at)]
        return self.out

    def backward(self, wrong: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the inputs at every block and of the recurrent weights."""
        pages = len(self.lengths)
        dh, dc = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        given, weights = np.empty_like(self.gates), np.zeros_like(recurrent)
        for t in range(len(self.places) - 1, -1, -1):
            at, k = self.places[t], len(self.places[t])
            i, f, o, g = np.split(self.gates[at], 4, axis=1)
            before = self.cell[at - self.step] if t else np.zeros((k, HIDDEN), np.float32)
            out, cell = dh[:k] + wrong[at], np.tanh(self.cell[at])
            inner = dc[:k] + out * o * (1 - cell ** 2)
            z = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f), out * cell * o * (1 - o), inner * i * (1 - g ** 2)], axis=1)
            given[at], dh[:k], dc[:k] = z, z @ recurrent.T, inner * f
            if t:
                weights += self.out[at - self.step].T @ z
        return given, weights


Weights = dict[str, np.ndarray]
SIDES = ("ahead", "back")


def _spans(lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array(lengths, np.int64)
    return np.cumsum(sizes) - sizes, sizes


def _train_once(weights: Weights, inputs: np.ndarray, labels: np.ndarray, lengths: Sequence[int]) -> Weights:
    """Gradients of the mean cross-entropy over the blocks of some pages."""
    runs = {side: Direction(*_spans(lengths), side == "back") for side in SIDES}
    hidden = np.concatenate([runs[s].forward(inputs @ weights[f"{s}_in"], weights[f"{s}_again"]) for s in SIDES], axis=1)
    wrong = ((_sigmoid(hidden @ weights["out"]) - labels) / len(labels)).astype(np.float32)
    gradients = {"out": hidden.T @ wrong}
    for s, part in zip(SIDES, np.split(wrong[:, None] * weights["out"], 2, axis=1)):
        given, gradients[f"{s}_again"] = runs[s].backward(part, weights[f"{s}_again"])
        gradients[f"{s}_in"] = inputs.T @ given
    return gradients


def train(pages: int = 1500, rounds: int = 4, at_once: int = 20, seed: int = 0) -> Weights:
    """Train the labeller on ``pages`` made-up pages; the same arguments give the same weights."""
    random = np.random.default_rng(seed)
    shapes = {"out": (2 * HIDDEN,)} | {f"{s}_in": (INPUTS, 4 * HIDDEN) for s in SIDES} | {f"{s}_again": (HIDDEN, 4 * HIDDEN) for s in SIDES}
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    examples = []
    for html, labels in page_layouts.made_up_pages(pages, seed):
        blocks = read_blocks(html)
        if len(blocks) != len(labels):
            raise AssertionError("a made-up page must give one block per labelled text")
        examples.append((np.concatenate([np.stack([path_vector(b.path) for b in blocks]), text_vectors(blocks)], axis=1), np.array(labels, np.float32)))
    step = 0
    for turn in range(rounds):
        order = random.permutation(len(examples))
        for first in range(0, len(order), at_once):
            chosen = [examples[i] for i in order[first:first + at_once]]
            inputs, labels = (np.concatenate(part) for part in zip(*chosen))
            # Hiding some names at random teaches the network to read the rest of the page too.
            hidden = np.unique(random.integers(0, len(inputs) * PATH_SIZE, len(inputs) * PATH_SIZE // 10))
            inputs[hidden // PATH_SIZE, hidden % PATH_SIZE] = 0
            gradients = _train_once(weights, inputs, labels, [len(l) for _, l in chosen])
            step += 1
            for name, gradient in gradients.items():  # Adam
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.99 * square[name] + 0.01 * gradient ** 2
                rate = 0.01 * (1 - turn / rounds)
                weights[name] = weights[name] - rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return weights


_TRAINED: dict[str, bytes] = {}


def trained_weights(spark: SparkSession) -> Weights:
    """The usual weights, trained once per process in a task of the cluster."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train())])], names=["weights"])

    if "usual" not in _TRAINED:
        _TRAINED["usual"] = bytes(spark.range(0, 1, 1, 1).mapInArrow(fit, "weights binary").first()["weights"])
    return pickle.loads(_TRAINED["usual"])


class Labeller:
    """Judges the blocks of pages; what a path adds to the network's input is computed once per path."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.inputs = np.concatenate([weights[f"{s}_in"] for s in SIDES], axis=1)
        self.known: dict[tuple[str, ...], np.ndarray] = {}

    def _path(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[path] = path_vector(path) @ self.inputs[:PATH_SIZE]
        return self.known[path]

    def is_main(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """For every block of all pages, in order: whether it belongs to the page's main text."""
        blocks = [block for page in pages for block in page]
        given = np.empty((len(blocks), self.inputs.shape[1]), np.float32)
        for first in range(0, len(blocks), BLOCKS_AT_ONCE):
            part = blocks[first:first + BLOCKS_AT_ONCE]
            given[first:first + len(part)] = text_vectors(part) @ self.inputs[PATH_SIZE:] + np.stack([self._path(b.path) for b in part])
        hidden = [Direction(*_spans([len(p) for p in pages]), s == "back").forward(np.ascontiguousarray(part), self.weights[f"{s}_again"])
                  for s, part in zip(SIDES, np.split(given, 2, axis=1))]
        return np.concatenate(hidden, axis=1) @ self.weights["out"] > 0


def main_texts(pages: Sequence[str | None], labeller: Labeller) -> list[str]:
    """The main text of each page: its chosen blocks, one a line."""
    read = [read_blocks(html or "") for html in pages]
    chosen = iter(labeller.is_main(read))
    return ["\n".join([block.text for block, main in zip(blocks, chosen) if main]) for blocks in read]


CHARS_AT_ONCE = 4_000_000


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "main_text") -> DataFrame:
    """Add ``out``, the main text of each page, to a table of pages.

    White space within a block becomes one space, character references are decoded, and
    blocks are joined by newlines in page order.  A null or empty page, or one without main
    text, gives empty text.  Rows and all other columns stay as they are, whatever their
    names; a column named like ``out`` is replaced.  Very long pages are read whole.
    """
    weights = trained_weights(pages.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(weights)
        for batch in batches:
            start = 0
            while start < len(batch):
                end, size = start, 0
                while end < len(batch) and (end == start or size < CHARS_AT_ONCE):
                    size += len(batch.column(0)[end].as_py() or "")
                    end += 1
                part = batch.slice(start, end - start)
                texts = main_texts(part.column(0).to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(texts, pa.string())], names=["row", "text"])
                start = end

    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c != out])
    rows = kept.select(F.col(f"`{html}`").alias("html"), F.struct("*").alias("row"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string"
    found = rows.mapInArrow(emit, schema)
    return found.select("row.*", F.col("text").alias(out))
