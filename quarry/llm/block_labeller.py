"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks, the stretches of text between block-level tags.
A bidirectional LSTM reads the whole sequence, each block as a vector of its
hashed tag path, its hashed words, its length and its share of link text, and
decides for every block whether it belongs to the article.  The network is
small, written in NumPy, and trained on made-up layouts; its weights are the
same in every run.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.page_layouts import layout
from quarry.llm.shingles import text_buffer, text_slices, word_hashes
from quarry.sources.tables import read_any

PATH_SIZE, WORD_SIZE, HIDDEN = 640, 64, 24
PAGES, BATCH, ROUNDS, RATE = 2400, 48, 4, 0.01      # training layouts, pages per step, passes, step size
PADDED_BLOCKS = 20_000                              # blocks, with padding, labelled together

# Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page, each with what ends it.
# ``head`` isn't one: its end tag may be left out, and what it holds is hidden by
# itself.  A list of choices ends at the latest where other content begins.
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
         "script style title noscript template svg textarea iframe object".split()}
_ENDS["select"] = re.compile(r"</select\s*>|(?=</?(?:select|form|div|p|h[1-6]|ul|ol|table|section|article|main|footer|body)\b)", re.I)
_RAW = ("script", "style")        # without an end tag they take the rest of the page
# As browsers read attributes, a quote counts only right after an equals sign.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def leaf_blocks(page: str) -> list[tuple[str, str, float]]:
    """Blocks of a page in order: tag path with class and id words, text, and share of link text.

    Character references are decoded, white space inside a block is one blank,
    and blocks without text are left out.  Unclosed tags are fine.
    """
    blocks: list[tuple[str, str, float]] = []
    open_tags: list[tuple[str, str]] = []
    parts: list[str] = []
    unclosed: set[str] = set()
    in_links, links, at = False, 0, 0

    def close_block() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = " ".join(words for _, words in open_tags)
                blocks.append((path, text, min(1.0, links / len(text))))
            parts.clear()
            links = 0

    def add(raw: str) -> None:
        nonlocal links
        if raw:
            parts.append(raw)
            links += len(raw.strip()) if in_links else 0

    while token := _TOKEN.search(page, at):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in _ENDS:
            if token[1] or tag in unclosed or (tag == "svg" and token[3].endswith("/")):
                continue
            if end := _ENDS[tag].search(page, at):
                at = end.end()
            elif tag in _RAW:
                at = len(page)
            else:
                unclosed.add(tag)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if token[1]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in VOID and tag != "head" and not token[3].endswith("/"):
            if tag not in INLINE:
                # an open paragraph or inline tag doesn't reach over a new block
                while open_tags and (open_tags[-1][0] in INLINE or open_tags[-1][0] == "p" or open_tags[-1][0] == tag == "li"):
                    open_tags.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[3])) if token[3] else ""
            open_tags.append((tag, f"{tag} {names}" if names else tag))
        in_links = any(t == "a" for t, _ in open_tags)
    add(page[at:])
    close_block()
    return blocks


_LETTERS_ONLY = np.ones(256, bool)
_LETTERS_ONLY[65:91] = _LETTERS_ONLY[97:123] = _LETTERS_ONLY[128:] = False


def _hashed(texts: list[str], size: int) -> np.ndarray:
    """How often each text's words fall into each of ``size`` hash classes, as a share of its words' root."""
    hashes, first = word_hashes(*text_buffer(pa.array(texts, pa.large_string())), _LETTERS_ONLY)
    counts = np.diff(first)
    code = np.repeat(np.arange(len(texts)), counts) * size + (hashes % np.uint64(size)).astype(np.int64)
    return np.bincount(code, minlength=len(texts) * size).reshape(-1, size) / np.sqrt(np.maximum(counts, 1))[:, None]


def block_vectors(blocks: list[tuple[str, str, float]]) -> np.ndarray:
    """The labeller's input, a row per block."""
    paths, texts, links = zip(*blocks)
    different = {path: i for i, path in enumerate(dict.fromkeys(paths))}
    path = np.minimum(_hashed(list(different), PATH_SIZE) * 4, 1)[[different[p] for p in paths]]
    length = np.log1p([len(t) for t in texts]) / 6
    return np.column_stack([path, np.minimum(_hashed(list(texts), WORD_SIZE), 1), length, links, np.ones(len(texts))]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 5):
        rng, inputs = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 3
        def draw(a: int, b: int) -> np.ndarray:
            return (rng.normal(size=(a, b)) / np.sqrt(a)).astype(np.float32)
        # forward and backward input and recurrent weights, then the output's
        self.weights = [draw(inputs, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(inputs, 4 * HIDDEN),
                        draw(HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN + 1, 1)]

    def _pass(self, x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray, kept: list | None) -> np.ndarray:
        """Hidden states (time x page x hidden) of one direction; padding leaves the state as it is."""
        given = x @ w
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = given[t] + h @ u
            s = _sigmoid(gates[:, :3 * HIDDEN])
            i, f, o, g = s[:, :HIDDEN], s[:, HIDDEN:2 * HIDDEN], s[:, 2 * HIDDEN:], np.tanh(gates[:, 3 * HIDDEN:])
            m = real[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            if kept is not None:
                kept.append((h, c, i, f, o, g, tanh, m))
            c, h = np.where(m, new, c), np.where(m, o * tanh, h)
            out[t] = h
        return out

    def chances(self, x: np.ndarray, real: np.ndarray, kept: tuple | None = None) -> np.ndarray:
        """Chance (time x page) that each block belongs to the article."""
        wf, uf, wb, ub, v = self.weights
        there = self._pass(x, real, wf, uf, kept and kept[0])
        back = self._pass(x[::-1], real[::-1], wb, ub, kept and kept[1])[::-1]
        both = np.concatenate([there, back, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        if kept:
            kept[2].append(both)
        return _sigmoid((both @ v)[..., 0])

    def _back(self, x: np.ndarray, d_out: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        d_u = np.zeros_like(u)
        d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, tanh, m = kept[t]
            d_h = d_h + d_out[t]
            d_new = np.where(m, d_c + d_h * o * (1 - tanh * tanh), 0)
            step = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                                   np.where(m, d_h * tanh, 0) * o * (1 - o), d_new * i * (1 - g * g)], axis=1)
            d_gates[t] = step
            d_u += h.T @ step
            d_h = step @ u.T + np.where(m, 0, d_h)
            d_c = np.where(m, d_new * f, d_c)
        return np.tensordot(x, d_gates, axes=([0, 1], [0, 1])), d_u

    def gradient(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over real blocks."""
        kept = ([], [], [])
        error = ((self.chances(x, real, kept) - label) * real / real.sum()).astype(np.float32)
        both, v = kept[2][0], self.weights[4]
        d_both = error[..., None] * v[:, 0]
        wf, uf = self._back(x, d_both[..., :HIDDEN], self.weights[1], kept[0])
        wb, ub = self._back(x[::-1], d_both[::-1, :, HIDDEN:2 * HIDDEN], self.weights[3], kept[1])
        return [wf, uf, wb, ub, np.tensordot(both, error, axes=([0, 1], [0, 1]))[:, None]]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, True
    return x, real


@lru_cache(maxsize=1)
def trained_labeller(seed: int = 5) -> Labeller:
    """A labeller trained on made-up layouts by Adam."""
    rng, model = np.random.default_rng(seed), Labeller(seed)
    pages = [layout(rng) for _ in range(PAGES)]
    vectors = [block_vectors([block[:3] for block in page]) for page in pages]
    labels = [np.array([[block[3]] for block in page], np.float32) for page in pages]
    m, v, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for _ in range(ROUNDS):
        order = rng.permutation(PAGES)
        for at in range(0, PAGES, BATCH):
            some, step = order[at:at + BATCH], step + 1
            x, real = _padded([vectors[i] for i in some])
            rate = RATE * (1 - step / (ROUNDS * PAGES / BATCH + 1))
            for k, g in enumerate(model.gradient(x, real, _padded([labels[i] for i in some])[0][..., 0])):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                model.weights[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-7)
    return model


def label_pages(model: Labeller, pages: list[list[tuple[str, str, float]]]) -> list[np.ndarray]:
    """For each page the chance of each block to belong to the article."""
    out: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    while order:
        some = [order.pop()]
        while order and len(some) < max(1, PADDED_BLOCKS // len(pages[some[0]])):
            some.append(order.pop())
        vectors = block_vectors([block for i in some for block in pages[i]])
        ends = np.cumsum([len(pages[i]) for i in some])
        chances = model.chances(*_padded(np.split(vectors, ends[:-1])))
        for k, i in enumerate(some):
            out[i] = chances[:len(pages[i]), k]
    return out


def _extract(model: Labeller, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_html"):
                pages = [leaf_blocks(page or "") for page in part.column("_html").to_pylist()]
                texts = ["\n\n".join(text for (_, text, _), p in zip(page, chance) if p >= threshold)
                         for page, chance in zip(pages, label_pages(model, pages))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts)], names=["page_id", "url", "text"])
    return run


def extract_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row, its blocks joined by an empty line.

    Null and empty pages, and pages without an article, have an empty text.
    Every row is read on its own, so repeated and null ids are fine; other
    columns than ``page_id``, ``url`` and ``html`` are ignored.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", F.col("html").alias("_html")).mapInArrow(
        _extract(trained_labeller(), threshold), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in characters."""
    return extract_text(read_any(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
