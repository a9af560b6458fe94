"""The audit of sources against plain Python with whole numbers, on small made-up texts and on stored ones."""

import os
import re
from collections import Counter, defaultdict

import pytest

from headway.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def audit(rows, min_docs=3, top=200):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        vocabulary = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in vocabulary) + len(vocabulary)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in vocabulary}

        own = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in vocabulary), o) for o in names - {s}]
            terms = [((own[s][t] - whole[t]) ** 2 // whole[t], t) for t in vocabulary if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(32, 8192), (2, 3)])
def test_small_texts(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "SOURCES", blocks[0])
    monkeypatch.setattr(divergence, "TERMS", blocks[1])
    rows = [("en", f"s{i % 5}", f"Apple the-PEAR{'!' * i} über ÜBER x{i % 3}y the " * (i % 4)) for i in range(30)]
    rows += [(None, None, None), (None, "a", "tie tie"), ("xx", "alone", "a b"), ("en", None, ""), ("en", "s9", "\x85你好 12"), rows[3], rows[3]]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, source string, text string, n long, term string")
    assert sorted(map(tuple, divergence.compare_sources(docs, top=4).collect())) == audit(rows, top=4)
    assert divergence.compare_sources(docs.limit(0)).count() == 0


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(map(tuple, divergence.audit_documents(spark, folder).collect())) == audit(rows)
