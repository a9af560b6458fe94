"""Byte-pair encoding and decoding with a public vocabulary file of word pieces.

The vocabulary file is in the JSON format of the tokenizers library: text is normalised to NFC and
lower case, cut into words, and each word's bytes are merged by rank until no pair of symbols has a
rank. Many words are merged at once: their symbols lie in one flat array, and in each round every
word merges its pair of lowest rank, found by binary search over the sorted pair keys.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.sources.tables import read_table

NO_RANK = np.int64(1) << 40
#: Bytes of words and pieces that a worker remembers, words merged at a time, and bytes of text encoded at a time.
REMEMBERED_BYTES, MERGED_WORDS, TEXT_BYTES = 16_000_000, 20_000, 1_000_000
ENCODED = "struct<ids: array<int>, decoded: string>"


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in plain}
    return table | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in table)}


class WordPieces:
    """A vocabulary file's merges and ids as arrays."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.n = len(ids) + len(self.special)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in map(_pair, model["merges"])], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.n + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        characters = _byte_characters()
        self.inner = np.array([ids[characters[b]] for b in range(256)], np.int64)
        self.final = np.array([ids[characters[b] + end] for b in range(256)], np.int64)
        tokens = [""] * self.n
        for token, i in (ids | self.special).items():
            tokens[i] = token
        self.tokens = pa.array(tokens)
        self.forget()

    def forget(self) -> None:
        """Keep only the special tokens among the words whose pieces are known."""
        self.known = pa.array(self.special, pa.string())
        self.known_ids = np.array([*self.special.values()], np.int32)
        self.known_ends = np.arange(len(self.special) + 1)

    def words(self, text: str) -> list[str]:
        """The words of a text, with special tokens that it spells out kept whole."""
        found: list[str] = []
        for part in self.special_pattern.split(text) if "<|" in text else [text]:
            if part in self.special:
                found.append(part)
            else:
                # Lower-casing goes letter by letter: a capital sigma at a word's end is no exception.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.pattern.findall(part)
        return found

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of distinct words, one after the other, and each word's number of pieces."""
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data], np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] * self.n + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1][(self.keys[at] == key) & (word[:-1] == word[1:])] = 0
            can = rank == 0
            rank[can] = self.ranks[at[can[:-1]]]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            still = lowest < NO_RANK
            done.append((word[~still], symbols[~still]))
            # The pair of lowest rank merges wherever it stands; of overlapping ones, every other.
            first = still & (rank == lowest)
            run = np.arange(len(first)) - np.maximum.accumulate(np.where(~first, np.arange(len(first)), -1))
            first &= run % 2 == 1
            new = symbols.copy()
            new[first] = self.merged[at[first[:-1]]]
            keep = still.copy()
            keep[1:] &= ~first[:-1]
            symbols, word = new[keep], word[keep]
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def pieces(self, words: pa.Array) -> np.ndarray:
        """Where each distinct word stands among the known ones, after new ones have joined them.

        Known words and their pieces lie in three flat arrays, which start anew when they have grown too long.
        """
        if self.known.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.known)))
        for at in range(0, len(new), MERGED_WORDS):
            part = new.slice(at, MERGED_WORDS)
            ids, counts = self.merge(part.to_pylist())
            self.known = pa.concat_arrays([self.known, part])
            self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])
            self.known_ends = np.concatenate([self.known_ends, self.known_ends[-1] + np.cumsum(counts)])
        return pc.index_in(words, value_set=self.known).to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        words = [self.words(t) if t else [] for t in texts.to_pylist()]
        n_words = np.array([len(w) for w in words], np.int64)
        flat = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode()
        which = self.pieces(flat.dictionary)[flat.indices.to_numpy()]
        start = self.known_ends[which]
        length = self.known_ends[which + 1] - start
        upto = np.concatenate([[0], np.cumsum(length)])
        ids = self.known_ids[np.arange(upto[-1]) + np.repeat(start - upto[:-1], length)]
        offsets = upto[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: its tokens as the vocabulary spells them, joined by blanks."""
        tokens = self.tokens.take(ids.values.slice(ids.offsets[0].as_py(), ids.offsets[-1].as_py() - ids.offsets[0].as_py()))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def _pair(merge: list[str] | str) -> tuple[str, str]:
    return tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge)


@functools.lru_cache(maxsize=1)
def word_pieces(vocabulary: str) -> WordPieces:
    """The vocabulary's arrays, built once for all tasks of a worker."""
    return WordPieces(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that decoding those ids gives, to each row.

    A null or empty text has no ids and decodes to an empty text. Input columns of the two names are
    replaced. ``vocabulary`` is the path of the vocabulary file on the driver; tasks get its contents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf(ENCODED)
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = word_pieces(shared.value)
        for batch in batches:
            # Each part goes out at once, so a worker never holds the results of a whole batch.
            for texts in slices(batch, TEXT_BYTES):
                ids = model.encode(texts)
                yield pa.StructArray.from_arrays([ids, model.decode(ids)], names=["ids", "decoded"])

    rows = docs.withColumn("_coded", coded(F.col(text)))
    return rows.withColumns({"token_ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and hashes of the ids and of the decoded text of every document."""
    coded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
