"""Audit of how the sources of each language differ in their choice of words.

Every pair of sources of a language is compared over the language's whole vocabulary. The comparison is a
cube of sources, sources and terms, cut into cells: a task gets two blocks of sources and one block of
terms, works out its part of all their divergences, and the parts are added up along the terms. All
arithmetic is in integers, so the result does not depend on how the cube was cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.session import new_run_dir
from headway.sources.tables import read_table

#: Sources and terms in a block.
SOURCES, TERMS = 32, 8192
#: Probabilities are counted in parts of this number.
PARTS = 1_000_000_000
#: The side of a source that is in both blocks of its cell, as the two are the same.
BOTH = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.isin(LOWER, range(97, 123)) | (LOWER >= 128)
COUNTS = "lang string, source string, term string, n long, docs long"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, lower-cased, and the number of each text's terms."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = LETTER[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    ends = np.append((np.cumsum(inside) - 1)[starts], inside.sum())
    letters = pa.py_buffer(LOWER[raw[inside]].tobytes())
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64).tobytes()), letters)
    return terms, np.diff(np.searchsorted(starts, bounds))


def _counted(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.RecordBatch:
    """Occurrences of each term by language and source, and in how many of the texts it stands."""
    terms, sizes = _terms(text)
    terms = terms.dictionary_encode()
    owner = np.repeat(np.arange(len(text)), sizes)
    word = terms.indices.to_numpy().astype(np.int64)
    numbers: dict[tuple[str, str], int] = {}
    of_text = np.array([numbers.setdefault(x, len(numbers)) for x in zip(lang.to_pylist(), source.to_pylist(), strict=True)], np.int64)
    names = list(numbers) or [("", "")]
    vocabulary = max(1, len(terms.dictionary))
    keys, n = np.unique(of_text[owner] * vocabulary + word, return_counts=True)
    once = np.unique(owner * vocabulary + word)
    docs = np.unique(of_text[once // vocabulary] * vocabulary + once % vocabulary, return_counts=True)[1]
    langs, sources = (pa.array(x, pa.string()).take(pa.array(keys // vocabulary)) for x in zip(*names, strict=True))
    term = terms.dictionary.take(pa.array(keys % vocabulary)).cast(pa.string())
    return pa.RecordBatch.from_arrays([langs, sources, term, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for text in slices(batch.column(2)):
            yield _counted(batch.column(0).slice(start, len(text)), batch.column(1).slice(start, len(text)), text)
            start += len(text)


def _share(count: Column, total: Column, size: Column) -> Column:
    """A term's probability in billionths, with one added to each count; exact beyond 64 bits."""
    one = F.lit(1).cast("long")
    billionths = F.call_function("div", (count + 1).cast("decimal(20,0)") * PARTS, (total + F.greatest(size, one)).cast("decimal(20,0)"))
    return F.when(size == 0, one).otherwise(billionths + one)


def _cell(cell: pa.Table) -> pa.Table:
    """One cell's part of the divergence of each source of its first block from each of its second, and back.

    Rows without a term tell what a source gives to terms that it lacks, and how many terms the block
    has. Terms that none of the sources has add the same amount each.
    """
    member, term, share, side = (cell[c].to_numpy() for c in ("member", "term", "share", "side"))
    plain = term < 0
    members, at = np.unique(member[plain], return_index=True)
    absent, side = share[plain][at], side[plain][at]
    seen, column = np.unique(term[~plain], return_inverse=True)
    shares = np.repeat(absent[:, None], len(seen) + 1, axis=1)
    shares[np.searchsorted(members, member[~plain]), column] = share[~plain]
    times = np.append(np.ones(len(seen), np.int64), pc.max(cell["n_terms"]).as_py() - len(seen))
    parts = []
    for i in range(len(members)):
        # Within one block every source is compared with all others.
        others = np.flatnonzero((side != side[i]) | (side == BOTH) & (np.arange(len(members)) != i))
        q = shares[others]
        parts.append((np.full(len(others), members[i]), members[others], (shares[i] - q) ** 2 // q @ times))
    a, b, value = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts, strict=True))
    return pa.table({"a": a, "b": b, "value": value})


def _pair_divergences(members: DataFrame, shares: DataFrame, blocks: DataFrame) -> DataFrame:
    """How far every source ``a`` is from every other source ``b`` of its language."""
    absent = members.join(blocks, "lang").select("lang", "member", "block", "blocks", "term_block", F.lit(-1).cast("long").alias("term"), F.col("absent").alias("share"), "n_terms")
    present = shares.select("lang", "member", "block", "blocks", "term_block", F.col("term_id").alias("term"), "share", F.lit(0).cast("long").alias("n_terms"))
    slices_ = absent.union(present).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), BOTH).otherwise((F.col("block") > F.col("other")).cast("int"))
    cells = slices_.select(
        "lang", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "term_block",
        "member", "term", "share", "n_terms", side.alias("side"),
    )
    parts = cells.groupBy("lang", "row", "column", "term_block").applyInArrow(_cell, "a long, b long, value long")
    return parts.groupBy("a", "b").agg(F.sum("value").alias("value"))


def compare_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200
) -> DataFrame:
    """How far each source of a language is from its other sources, and which terms set it apart.

    Terms are runs of letters A-Z and of characters outside ASCII, with A-Z lower-cased; those that stand in
    at least ``min_docs`` texts of a language are its vocabulary. Each source, and the language as a whole,
    gives each of these terms a probability in billionths, ``p``, with one added to its count. The distance of
    ``p`` from another probability ``q`` is ``(p - q)^2 / q``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the items are the
    language's other sources, each with the distance summed over the vocabulary. In part ``term`` they are the
    ``top`` terms of the source that it uses more than the whole language does. Ranks go by falling value, then
    by the item's UTF-8 bytes.

    Null texts, languages and sources count as empty ones; repeated rows count each time. A source without terms
    is compared like any other, and without a vocabulary all distances are 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "source-audit")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = stored(rows.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    # Writing fixes the numbers of the terms.
    vocabulary = stored(common.withColumn("term_id", F.monotonically_increasing_id()), "vocabulary")
    used = counts.drop("docs").join(vocabulary.drop("docs"), ["lang", "term"])

    zero = F.lit(0).cast("long")
    groups = rows.select("lang", "source").distinct()
    # Stored, its size is known, and joins with it need not bring a language's rows together.
    sizes = stored(groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).alias("blocks")).join(
        vocabulary.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_n").alias("lang_total")), "lang", "left"
    ).fillna(0), "languages")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    members = stored(groups.join(totals, ["lang", "source"], "left").fillna(0).join(sizes, "lang").select(
        "*", F.monotonically_increasing_id().alias("member"), F.pmod(F.xxhash64("source"), "blocks").alias("block"),
        _share(zero, F.col("total"), F.col("size")).alias("absent"),
    ), "members")

    term_blocks = F.greatest(F.ceil(F.col("size") / TERMS), F.lit(1).cast("long"))
    term_block = F.pmod(F.xxhash64("term_id"), term_blocks).alias("term_block")
    shares = stored(used.join(members, ["lang", "source"]).select(
        "lang", "source", "term", "term_id", "member", "block", "blocks", term_block,
        _share(F.col("n"), F.col("total"), F.col("size")).alias("share"), _share(F.col("lang_n"), F.col("lang_total"), F.col("size")).alias("lang_share"),
    ), "shares")
    filled = vocabulary.join(sizes, "lang").groupBy("lang", term_block).agg(F.count("*").alias("n_terms"))
    blocks = sizes.select("lang", F.explode(F.sequence(zero, term_blocks - 1)).alias("term_block")).join(filled, ["lang", "term_block"], "left").fillna(0)

    pairs = _pair_divergences(members, shares, blocks)
    names = members.select(F.col("member").alias("a"), "lang", "source")
    items = members.select(F.col("member").alias("b"), F.col("source").alias("item"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    of_pairs = pairs.join(names, "a").join(items, "b").select("*", F.lit("pair").alias("part"), F.row_number().over(by_value).alias("rank"))
    apart = F.col("share") - F.col("lang_share")
    of_terms = shares.where(apart > 0).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", apart * apart, F.col("lang_share")).alias("value")
    )
    return of_pairs.select(*columns).union(of_terms.select("*", F.row_number().over(by_value).alias("rank")).where(F.col("rank") <= top).select(*columns))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every two sources of a language, and the terms that set each source apart, over all documents."""
    return compare_sources(read_table(spark, folder, "documents"))
