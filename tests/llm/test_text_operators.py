"""Each text operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import os
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import bpe, exact_dedup, line_dedup, mixing, near_dedup, perfect_hash, quality_rules

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^ \t-\r]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORDS = "alder brook cedar delta ember fjord grove haven inlet jetty knoll ledge marsh notch ocean plain quay ridge shoal tarn".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def rows():
    """Made-up documents: nulls, blanks, repeats, ties, shared lines, near copies and one very long text."""
    base = prose(1, 120)
    texts = [None, "", " \n\t ", "One", "one", "ONE\n", base, base.upper(), base, base.replace("alder", "elder", 2), prose(2, 20_000), "ß É\x85é", "a b a b a b a b"]
    texts += [f"{prose(10 + i, 60)}\n Shared Line \nshared line\n{i}" for i in range(12)]
    out = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return [*out, out[6], out[0], (None, "text without a key", "en", "s1"), (None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "d")
    names = "doc_id long, text string, lang string, source string"
    # Columns with the operators' own names must not get in their way.
    spark.createDataFrame(rows(), names).withColumns({"n_words": F.lit("x"), "key": F.lit(1), "id": F.lit(2), "name": F.lit(3)}).write.parquet(path)
    return spark.read.parquet(path)


def by_row(frame, *columns):
    return Counter(tuple(r[c] for c in columns) for r in frame.collect())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_statistics(docs):
    expected = Counter()
    for key, text, *_ in rows():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[key, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    out = quality_rules.apply_rules(docs)
    assert by_row(out, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert not out.where("kept and base_failed").count() and quality_rules.apply_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("naming", [{}, {"bits": 2, "block_bytes": 64}])
def test_exact_copies(docs, naming):
    few = docs if not naming else docs.where("length(text) < 2000 or text is null")
    groups = defaultdict(list)
    for key, text, *_ in rows():
        if not naming or text is None or len(text) < 2000:
            groups[(text or "").translate(LOWER)].append(key)
    expected = Counter()
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        expected.update((k, keep, len(keys), k == keep, sha(text)) for k in keys)
    out = exact_dedup.find_copies(few, **naming)
    assert by_row(out, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_common_lines(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 5)  # several shards, and several copies of the common line's
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    found = Counter(k for _, text, *_ in rows() for k in {key(x) for x in (text or "").split("\n")})
    expected = Counter()
    for doc, text, *_ in rows():
        lines = (text or "").split("\n")
        stay = [x for x in lines if not key(x) or found[key(x)] < 10]
        expected[doc, len(lines), len(lines) - len(stay), "\n".join(stay)] += 1
    assert by_row(line_dedup.drop_common_lines(docs), "doc_id", "n_lines", "n_dropped", "text") == expected
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(5).integers(0, 2**63, 5000).astype(np.uint64)
    found = perfect_hash.lookup(keys, *perfect_hash.build(keys))
    assert sorted(found) == list(range(len(keys)))
    assert len(perfect_hash.build(keys[:0])[0]) == 0


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return sets, label


def test_near_copies(docs):
    data = rows()
    sets, label = brute_components([r[1] for r in data], 3, 85)
    expected = Counter()
    for (key, *_), s, mine in zip(data, sets, label, strict=True):
        least = min((r[0] for r, x in zip(data, label, strict=True) if x == mine and r[0] is not None), default=None)
        expected[key, len(s), least if s else key] += 1
    assert by_row(near_dedup.find_near_copies(docs, width=3, percent=85), "doc_id", "n_shingles", "component_id") == expected
    kept = near_dedup.drop_near_copies(docs, width=3, percent=85)
    assert kept.columns == docs.columns and kept.where("text is not null and text rlike '[^ \\t-\\r]'").count() == len({x for x, s in zip(label, sets, strict=True) if s})
    assert near_dedup.find_near_copies(docs.limit(0)).count() == 0


def test_large_group_of_near_copies_becomes_one_component(spark):
    """Copies differ from an original that is itself among the rows, each in words of its own."""
    original = np.random.default_rng(3).choice(WORDS, 400)
    texts = [" ".join(original)]
    for i in range(150):
        rng = np.random.default_rng(100 + i)
        copy = original.astype(object)
        copy[rng.choice(400, rng.integers(1, 9), replace=False)] = f"w{i}"
        texts.append(" ".join(copy))
    out = near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=3, percent=85)
    assert {r.component_id for r in out.collect()} == {0}


@pytest.mark.parametrize("side", [7, 8, 10])
def test_pairs_among_many_texts_that_share_a_passage_are_all_found(spark, side):
    """Texts of a shared half and a half of their own meet in most buckets, but only pairs are similar."""
    shared = prose(4, 120)
    texts = []
    for i in range(150):
        own = " ".join(f"{w}{i}" for w in prose(300 + i, 70).split())
        texts += [f"{shared} {own}", f"{shared} {own} again"]
    out = near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=3, percent=85, side=side)
    assert {r.doc_id: r.component_id for r in out.collect()} == {i: i - i % 2 for i in range(300)}


def test_mixing(docs):
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    first = mixed.where("mix_epoch = 0")
    assert by_row(first, "doc_id", "text") == by_row(docs, "doc_id", "text")
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    clashing = docs.withColumns({"_source": F.lit("own"), "__times": F.lit(9)})
    again = mixing.mix_sources(clashing, max_repeats=2.0)
    assert again.columns == [*clashing.columns, "mix_epoch", "mix_order"] and not again.where("_source <> 'own' or __times <> 9").count()
    assert by_row(again, "doc_id", "mix_epoch", "mix_order") == by_row(mixed, "doc_id", "mix_epoch", "mix_order")


def test_mixing_meets_target_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'w w w w' as text", "if(id < 4000, 'big', if(id < 5500, 'mid', 'small')) as source")
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    times = {r.source: r["count"] / n for r, n in zip(sorted(mixed.groupBy("source").count().collect()), (4000, 1500, 500), strict=True)}
    # The smallest source is read twice, the largest once, and the middle one by the same power of its share.
    power = np.log(2) / np.log(8)
    assert times["big"] == 1 and abs(times["small"] - 2) < 0.02 and abs(times["mid"] - (4000 / 1500) ** power) < 0.02
    sizes = spark.createDataFrame([("big", 8000), ("small", 1000)], "source string, words long")
    target = mixing.source_weights(sizes, max_repeats=100.0, target_entropy=0.5).select("weight").collect()
    assert abs(-sum(r.weight * np.log(r.weight) for r in target) - 0.5) < 1e-6


def test_bpe_equals_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    odd = ["<|endoftext|> and <|startoftext|>x", "ΣΑΣ İstanbul ǅ ﬁ", "é É 你好 🎉🎉 12345", "aaaa" * 50, "don't we'll x\x1fy", "İ z"]
    texts = [r[1] for r in rows()] + odd + [" ".join(c for c in map(chr, range(a, a + 64)) if unicodedata.category(c) != "Cn") for a in range(1, 0x3000, 64)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in bpe.encode_texts(frame).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), texts[row.doc_id]
    assert bpe.encode_texts(docs.limit(0)).count() == 0
