"""Main text of web pages, found by a recurrent network that labels every block of a page.

A page is a sequence of leaf blocks. Each block is described by its tag path, its hashed words and a
few sizes, and a bidirectional LSTM reads the whole sequence in both directions before it decides
which blocks belong to the article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.llm.html_blocks import Block, leaf_blocks
from headway.llm.page_layouts import training_page
from headway.llm.shingles import word_hashes
from headway.sources.tables import read_table

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 24
INPUTS = PATH_SIZE + WORD_SIZE + 4
TRAINING_PAGES, EPOCHS, BATCH = 1_500, 6, 50
#: Blocks, padding included, that are labelled in one pass.
PASS_BLOCKS = 40_000


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    vector[[crc32(name.encode()) % PATH_SIZE for name in path]] = 1
    return vector


def block_features(texts: list[str], paths: list[tuple[str, ...]], links: list[float]) -> np.ndarray:
    """One row for each block: path names, share of hashed words, length, links and punctuation."""
    out = np.zeros((len(texts), INPUTS), np.float32)
    if texts:
        out[:, :PATH_SIZE] = [_path_vector(p) for p in paths]
        hashes, counts = word_hashes(pa.array(texts))
        cells = np.repeat(np.arange(len(texts)), counts) * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
        found = np.bincount(cells, minlength=len(texts) * WORD_SIZE).reshape(-1, WORD_SIZE)
        out[:, PATH_SIZE:-4] = np.sqrt(found / np.maximum(counts, 1)[:, None])
        out[:, -4] = np.log1p(counts) / 4
        out[:, -3] = links
        out[:, -2] = [t[-1] in ".!?:;" for t in texts]
        out[:, -1] = counts > 12
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, rng: np.random.Generator):
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": scale(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": scale(INPUTS, 4 * HIDDEN), f"{way}_own": scale(HIDDEN, 4 * HIDDEN), f"{way}_bias": np.zeros(4 * HIDDEN, np.float32)}

    def _run(self, x: np.ndarray, real: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of a padded batch (steps, pages, inputs); padding carries states through."""
        w, own = self.weights, self.weights[f"{way}_own"]
        drive = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        h, c = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            z = drive[t] + h @ own
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = f * c + i * g
            steps.append((t, h, c, i, f, o, g, np.tanh(new)))
            mask = real[t][:, None]
            c = np.where(mask, new, c)
            h = np.where(mask, o * steps[-1][-1], h)
            states[t] = h
        return states, steps

    def scores(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Chance that each block belongs to the article."""
        states = np.concatenate([self._run(x, real, way)[0] for way in ("ahead", "back")], 2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0]

    def gradients(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy by back-propagation through time."""
        runs = {way: self._run(x, real, way) for way in ("ahead", "back")}
        states = np.concatenate([runs[way][0] for way in runs], 2)
        error = ((_sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0] - y) * real / real.sum())[..., None]
        grads = {"out": np.einsum("tbh,tbo->ho", states, error), "bias": error.sum((0, 1))}
        into = error @ self.weights["out"].T
        for k, way in enumerate(runs):
            own = self.weights[f"{way}_own"]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_own = np.zeros_like(own)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed in reversed(runs[way][1]):
                mask = real[t][:, None]
                dh = dh + into[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                d_new = np.where(mask, dc + dh * o * (1 - squashed**2), 0)
                dz = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), np.where(mask, dh * squashed, 0) * o * (1 - o), d_new * i * (1 - g**2)], 1)
                dz_all[t] = dz
                d_own += h.T @ dz
                dh, dc = np.where(mask, 0, dh) + dz @ own.T, np.where(mask, 0, dc) + d_new * f
            grads |= {f"{way}_own": d_own, f"{way}_bias": dz_all.sum((0, 1)), f"{way}_in": np.einsum("tbi,tbz->iz", x, dz_all, optimize=True)}
        return grads


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[: len(page), i], real[: len(page), i] = page, True
    return x, real


def fit_labeller(n_pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 11) -> BlockLabeller:
    """Train on ``n_pages`` generated pages with Adam; the result depends on the arguments only."""
    rng = np.random.default_rng(seed)
    pages = []
    for _ in range(n_pages):
        texts, paths, links, labels = zip(*training_page(rng), strict=True)
        pages.append(np.column_stack([block_features(list(texts), list(paths), list(links)), labels]))
    pages.sort(key=len)
    model = BlockLabeller(rng)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for _ in range(epochs):
        for start in rng.permutation(np.arange(0, n_pages, BATCH)):
            x, real = _padded(pages[start : start + BATCH])
            step += 1
            for k, g in model.gradients(x[..., :-1], real, x[..., -1]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                model.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def article_blocks(blocks: list[Block], scores: np.ndarray) -> list[Block]:
    """The blocks that belong to the article.

    A part of the page whose text mostly scores as article is kept whole, short lines included.
    """
    length, article = defaultdict(int), defaultdict(float)
    for b, s in zip(blocks, scores, strict=True):
        length[b.part] += len(b.text)
        article[b.part] += len(b.text) * s
    whole = {p for p in length if p is not None and 2 * article[p] >= length[p]}
    return [b for b, s in zip(blocks, scores, strict=True) if s >= 0.5 or b.part in whole]


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The article of each page: its blocks in page order, joined by an empty line."""
    blocks = [leaf_blocks(p or "") for p in pages]
    flat = [b for bs in blocks for b in bs]
    features = block_features([b.text for b in flat], [b.path for b in flat], [b.linked / (len(b.text) + b.linked / 9) for b in flat])
    each = np.split(features, np.cumsum([len(b) for b in blocks])[:-1]) if blocks else []
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        # Pages of similar length go together; the longest comes last in its group.
        n = 1
        while n < len(order) and (n + 1) * len(blocks[order[n]]) <= PASS_BLOCKS:
            n += 1
        group, order = order[:n], order[n:]
        scores = model.scores(*_padded([each[i] for i in group]))
        for k, i in enumerate(group):
            out[i] = "\n\n".join(b.text for b in article_blocks(blocks[i], scores[: len(blocks[i]), k]))
    return out


def extract_text(pages: DataFrame, model: BlockLabeller, html: str = "html") -> DataFrame:
    """Add ``text``, the page's article, and ``n_chars``, its code points, to each row.

    A null or empty page, or one without an article, has an empty text. Input columns of the two
    names are replaced; repeated rows get the same text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([t for part in slices(batch) for t in main_texts(part.to_pylist(), shared.value)], pa.string())

    return pages.withColumn("text", extracted(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, fit_labeller()).select("page_id", "url", "text", "n_chars")
