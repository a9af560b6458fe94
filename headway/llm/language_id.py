"""Language identification by prediction with partial matching.

For every language a tree of byte contexts of up to three bytes is counted on a sample of labelled
texts. A byte costs as many bits as the longest known context gives it; a byte that a context has not
seen costs the context's escape and is looked up in the next shorter one. The text belongs to the
language whose frozen statistics encode all of it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.llm.samples import bounded_sample, key_remainder
from headway.sources.tables import read_table

BLANK, DIGIT, MARK = 0, 1, 2
N_SYMBOLS = 3 + 26 + 128
#: Labelled texts of each language that the trees are counted on, about.
SAMPLE_TEXTS = 2_000
#: Contexts seen fewer times, over all languages, are cut off the trees.
MIN_CONTEXT = 40
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Bytes as symbols: letters without case, blanks, digits, other marks, and each byte from 128 on."""
    table = np.full(256, MARK, np.int64)
    table[[32, *range(9, 14)]] = BLANK
    table[48:58] = DIGIT
    table[65:91] = table[97:123] = np.arange(3, 29)
    table[128:] = np.arange(29, N_SYMBOLS)
    return table


SYMBOLS = _symbols()


def _contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's three predecessors as one number, its symbol, and the texts' bounds.

    Texts begin as if three blanks stood before them.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    symbols = SYMBOLS[raw]
    context = np.zeros(len(symbols), np.int64)
    starts = bounds[:-1][np.diff(bounds) > 0]
    for back in (1, 2, 3):
        before = np.zeros(len(symbols), np.int64)
        before[back:] = symbols[:-back]
        for k in range(back):
            at = starts + k
            before[at[at < len(before)]] = BLANK
        context += before * N_SYMBOLS ** (back - 1)
    return context, symbols, bounds


class ContextTrees:
    """The costs, in bits, of every symbol in every known context and language."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages = languages
        n, s = len(languages), N_SYMBOLS
        context, symbol = np.divmod(grams, s)
        self.row = np.zeros(s**3, np.int32)
        chances = [np.full((1, n, s), 1 / s)]
        rows = 1
        for order in range(4):
            suffix = context % s**order
            known, at, = np.unique(suffix, return_inverse=True)
            seen = np.zeros((len(known), n, s))
            np.add.at(seen, (at, language, symbol), counts)
            often = seen.sum((1, 2)) >= (MIN_CONTEXT if order else 0)
            known, seen = known[often], seen[often]
            shorter = np.concatenate(chances)[self.row[known]]
            kinds = (seen > 0).sum(2, keepdims=True)
            total = np.maximum(seen.sum(2, keepdims=True) + kinds, 1e-9)
            escaped = np.where(kinds > 0, kinds / total, 1.0)
            chances.append(np.where(seen > 0, seen / total, escaped * shorter))
            # Rows of longer contexts replace those of their suffixes.
            self.row.reshape(-1, s**order)[:, known] = rows + np.arange(len(known))
            rows += len(known)
        self.bits = -np.log2(np.concatenate(chances)).transpose(0, 2, 1).astype(np.float32).copy()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        context, symbols, bounds = _contexts(texts)
        out = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            costs = self.bits[self.row[context], symbols]
            out[filled] = np.add.reduceat(costs, bounds[filled], axis=0, dtype=np.float64)
        return out


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for part in slices(texts):
                context, symbols, _ = _contexts(part)
                grams, counts = np.unique(context * N_SYMBOLS + symbols, return_counts=True)
                yield pa.record_batch([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])


def fit_trees(labelled: DataFrame, key: str = "doc_id", sample_texts: int = SAMPLE_TEXTS) -> ContextTrees | None:
    """Count the trees on about ``sample_texts`` texts of each language; None without labelled texts.

    ``labelled`` has the key and the columns ``lang`` and ``text``; rows with a null are left out.
    """
    known = labelled.select(key, "lang", "text").dropna()
    sample = bounded_sample(known, key, sample_texts, by="lang").select("lang", "text")
    counts = sample.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # At most one row for each four bytes in the bounded sample.
    found = counts.orderBy("lang", "gram").toArrow()
    if not len(found):
        return None
    languages = sorted(set(found["lang"].to_pylist()))
    index = pc.index_in(found["lang"], pa.array(languages)).to_numpy()
    return ContextTrees(languages, index, found["gram"].to_numpy(), found["n"].to_numpy())


def predict_language(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability against the others (0 to 1).

    A null text or one without a letter is ``und`` with score 0, and so is every text if there are no
    trees. Of equally long codes the first language by name wins. Columns of these names are replaced.
    """
    if trees is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(shared.value.languages)
        for batch in batches:
            bits = np.concatenate([shared.value.lengths(part) for part in slices(batch)])
            least = bits.argmin(1) if len(bits) else np.zeros(0, np.int64)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)) if len(bits) else np.ones((0, 1))
            yield pa.StructArray.from_arrays([names.take(pa.array(least)), pa.array(1 / odds.sum(1))], names=["lang", "score"])

    rows = docs.withColumn("_best", best(F.col(text)))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return rows.withColumns(
        {
            "lang_pred": F.when(letters, F.col("_best.lang")).otherwise(UNKNOWN),
            "score": F.when(letters, F.col("_best.score")).otherwise(0.0),
        }
    ).drop("_best")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents are kept out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = key_remainder("doc_id", 4) == 2
    trees = fit_trees(docs.where(~held_out))
    predicted = predict_language(docs.select("doc_id", "text"), trees)
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
