"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is a trie of terms: a few insults to begin with, and the words and word stems that
labelled texts show to be typical of toxic ones. Levenshtein automata for one edit, intersected with
the trie, are compiled into a single automaton that reads all words of many texts in step. A found term counts less when
the words around it quote or report it instead of using it. A logistic function of the counts,
fitted on the labelled texts, gives the score.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import slices
from headway.llm.samples import bounded_sample, key_remainder
from headway.sources.tables import read_table

#: Insults that need no labelled example.
FIRST_TERMS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting")
#: Labelled texts used for fitting, about.
SAMPLE_TEXTS = 10_000
#: A learned term was seen between this many different pairs of neighbours in toxic texts,
MIN_PLACES = 6
#: in this many toxic texts, and is this many times as frequent in them as in others.
MIN_TEXTS, MIN_LIFT = 2, 20.0
#: Lengths of word stems, which match words with any ending.
STEMS = range(4, 8)
#: Terms of this length or more may be misspelled by one edit.
MISSPELLED_FROM = 5
#: Characters on either side of a term that tell quotation from abuse, and what a quoted term counts.
WINDOW, QUOTED_WEIGHT = 60, 0.2
#: What a misspelled term counts.
MISSPELLED_WEIGHT = 0.7
OPENING = re.compile(r"[\"“„«][^\"”»\n]*$")
CLOSING = re.compile(r"^[^\"“„«\n]*[\"”»]")
REPORTED = re.compile(r"\b(?:said|says|wrote|called|quote[sd]?|reported|the (?:word|term|insult|slur))\b")
SPANS = "struct<abuse: double, misspelled: double, spans: array<struct<start: int, length: int, edits: int, quoted: boolean>>>"


class TermAutomaton:
    """All words that begin with a stem or lie within one edit of a term.

    A table of states and character classes: state 0 is dead, state 2 has read a stem. ``edits`` gives, for the state after a word's last character, the fewest edits
    to a term, or -1.
    """

    def __init__(self, terms: list[str], stems: list[str] = ()):
        letters = sorted({c for t in (*terms, *stems) for c in t})
        self.codes = {c: i + 2 for i, c in enumerate(letters)}  # 0: between words, 1: any other letter
        children: list[dict[int, int]] = [{}]
        length_at: dict[int, int] = {}
        stem_ends = set()
        for k, term in enumerate([*terms, *stems]):
            node = 0
            for c in term:
                nxt = children[node].get(self.codes[c])
                if nxt is None:
                    nxt = children[node][self.codes[c]] = len(children)
                    children.append({})
                node = nxt
            if k < len(terms):
                length_at[node] = len(term)
            else:
                stem_ends.add((node, 0))
        begun = frozenset({(-1, 0)})

        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add what a missing letter allows, and drop states that have spent an edit for nothing."""
            if states & stem_ends:
                return begun
            states |= {(child, 1) for node, e in list(states) if e == 0 for child in children[node].values()}
            return frozenset(s for s in states if s[1] == 0 or (s[0], 0) not in states)

        first = closed({(0, 0)})
        numbers, todo = {frozenset(): 0, first: 1, begun: 2}, [first]
        table = {0: np.zeros(len(letters) + 2, np.int32), 2: np.full(len(letters) + 2, 2, np.int32)}
        edits = {0: -1, 2: 0}
        while todo:
            states = todo.pop(0)
            row = np.zeros(len(letters) + 2, np.int32)
            # What any letter leads to: one more letter, or another one in a letter's place.
            edited = {(node, 1) for node, e in states if e == 0}
            edited |= {(child, 1) for node, e in states if e == 0 for child in children[node].values()}
            exact: dict[int, set[tuple[int, int]]] = {}
            for node, e in states:
                for code, child in children[node].items():
                    exact.setdefault(code, set()).add((child, e))
            for code in range(1, len(row)):
                if code > 1 and code not in exact:
                    row[code] = row[1]
                    continue
                after = closed(edited | exact.get(code, set()))
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row[code] = numbers[after]
            table[numbers[states]] = row
            ends = [e for node, e in states if node in length_at and (e == 0 or length_at[node] >= MISSPELLED_FROM)]
            edits[numbers[states]] = min(ends, default=-1)
        self.table = np.array([table[i] for i in range(len(table))])
        self.edits = np.array([edits[i] for i in range(len(table))], np.int8)
        self.classes = np.array([chr(i).isalnum() for i in range(sys.maxunicode + 1)], np.uint16)
        for c, code in self.codes.items():
            self.classes[ord(c)] = code

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and edits of every word of a lower-case text that is a term or nearly one."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        codes = self.classes[points]
        edge = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        starts, lengths = edge[::2], edge[1::2] - edge[::2]
        out, live, state, k = [], np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        while len(live):
            over = (lengths[live] == k) | (state == 2)
            found = over & (self.edits[state] >= 0)
            out.append((live[found], self.edits[state[found]]))
            live, state = live[~over], state[~over]
            state = self.table[state, codes[starts[live] + k]]
            live, state, k = live[state > 0], state[state > 0], k + 1
        if not out:
            return (np.zeros(0, np.int64),) * 3
        at = np.concatenate([x[0] for x in out])
        order = np.argsort(at)
        at = at[order]
        return starts[at], lengths[at], np.concatenate([x[1] for x in out])[order]


def is_quoted(text: str, start: int, length: int) -> bool:
    """Whether the words around a term quote or report it."""
    before, after = text[max(0, start - WINDOW) : start], text[start + length : start + length + WINDOW]
    return bool(OPENING.search(before) and CLOSING.search(after) or REPORTED.search(before))


def _found(texts: pa.Array, automaton: TermAutomaton, innocent: frozenset[str]) -> list[dict]:
    """Weighted counts and spans of each text; the texts are read as one."""
    lower = [(t or "").replace("İ", "i").lower() for t in texts.to_pylist()]
    joined = "\n".join(lower)
    ends = np.cumsum([len(t) + 1 for t in lower])
    out = [{"abuse": 0.0, "misspelled": 0.0, "spans": []} for _ in lower]
    for start, length, edits in zip(*(x.tolist() for x in automaton.find(joined)), strict=True):
        i = int(np.searchsorted(ends, start, side="right"))
        offset = start - (int(ends[i - 1]) if i else 0)
        if edits and lower[i][offset : offset + length] in innocent:
            continue
        quoted = is_quoted(lower[i], offset, length)
        out[i]["misspelled" if edits else "abuse"] += QUOTED_WEIGHT if quoted else 1.0
        out[i]["spans"].append({"start": offset, "length": length, "edits": edits, "quoted": quoted})
    return out


def find_terms(docs: DataFrame, automaton: TermAutomaton, innocent: frozenset[str] = frozenset(), text: str = "text") -> DataFrame:
    """Add ``toxic_terms``: weighted counts of terms and misspelled terms, and where they stand.

    ``innocent`` words are no misspellings, however near to a term they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((automaton, innocent))

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("edits", pa.int32()), ("quoted", pa.bool_())])
        kind = pa.struct([("abuse", pa.float64()), ("misspelled", pa.float64()), ("spans", pa.list_(span))])
        for batch in batches:
            yield pa.concat_arrays([pa.array(_found(part, *shared.value), kind) for part in slices(batch)])

    return docs.withColumn("toxic_terms", found(F.col(text)))


def learn_terms(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Words and stems typical of toxic texts, from columns ``text`` and ``toxic``.

    A term has to stand between different neighbours each time, so a text copied many times does not
    make its words typical. Of several stems in a row only the shortest is kept.
    """
    words = labelled.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+").alias("words"))
    stems = ", ".join(f"if(length(w) > {n}, concat(left(w, {n}), '*'), null)" for n in STEMS)
    terms = F.expr(f"array_compact(flatten(transform(words, w -> array(w, {stems}))))")
    places = F.expr(
        f"""flatten(transform(words, (w, i) -> transform(array_compact(array(w, {stems})),
              t -> struct(t as term, xxhash64(get(words, i - 1), get(words, i + 1)) as place))))"""
    )
    toxic, clean = words.where("toxic = 1"), words.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    often = toxic.select(F.explode(places).alias("x")).groupBy("x.term").agg(F.countDistinct("x.place").alias("places"))
    often = often.where((F.col("places") >= MIN_PLACES) & (F.length("term") >= 3))
    toxic = toxic.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(F.count("*").alias("toxic"))
    clean = clean.select(F.explode(F.array_distinct(terms)).alias("term")).join(often, "term", "left_semi")
    rates = often.join(toxic.where(F.col("toxic") >= MIN_TEXTS), "term").join(clean.groupBy("term").agg(F.count("*").alias("clean")), "term", "left")
    lift = (F.col("toxic") / max(n_toxic, 1)) / ((F.coalesce("clean", F.lit(0)) + 0.5) / max(n_clean, 1))
    found = sorted(r.term for r in rates.where(lift >= MIN_LIFT).select("term").collect())
    short: list[str] = []
    for stem in sorted((t[:-1] for t in found if t.endswith("*")), key=len):
        if not stem.startswith(tuple(short)):
            short.append(stem)
    return [t for t in found if not t.endswith("*")], short


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and bias of a regularised logistic function, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.diag([0.02] * (len(w) - 1) + [1e-4]) * max(len(x), 1) ** 0.5
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + keep, x.T @ (y - p) - keep @ w)
    return w


class ToxicityModel:
    """An automaton, words that it must not take for misspelled terms, and the weight of what it finds."""

    def __init__(self, automaton: TermAutomaton, innocent: frozenset[str], weights: np.ndarray):
        self.automaton, self.innocent, self.weights = automaton, innocent, [float(w) for w in weights]

    def score(self, terms: Column) -> Column:
        weight, bias = self.weights
        return 1 / (1 + F.exp(-(F.log1p(terms["abuse"] + MISSPELLED_WEIGHT * terms["misspelled"]) * weight + bias)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn terms and weights from about ``sample_texts`` texts that ``labels`` marks 0 or 1.

    Null keys, labels and texts are left out; a key labelled both ways counts as toxic. Without
    labelled texts of both kinds, one found term makes a text toxic.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").alias("toxic")).dropna()
    # At most about sample_texts short rows, whatever the size of the tables.
    sample = F.broadcast(bounded_sample(marked, key, sample_texts))
    texts = docs.select(key, "text").dropna().join(sample, key).select("text", "toxic")
    terms, stems = learn_terms(texts)
    automaton = TermAutomaton(sorted({*FIRST_TERMS, *terms}), stems)
    # Words near a term that texts without toxicity use are words of their own.
    span = F.explode("toxic_terms.spans").alias("x")
    near = find_terms(texts.where("toxic = 0"), automaton).select("text", span).where("x.edits > 0")
    word = F.lower(F.substring("text", F.col("x.start") + 1, F.col("x.length")))
    innocent = frozenset(r.word for r in near.select(word.alias("word")).distinct().collect())
    counts = find_terms(texts, automaton, innocent).select("toxic", "toxic_terms.abuse", "toxic_terms.misspelled").toArrow()
    y = counts["toxic"].to_numpy().astype(float)
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(automaton, innocent, np.array([4.0, -2.0]))
    found = counts["abuse"].to_numpy() + MISSPELLED_WEIGHT * counts["misspelled"].to_numpy()
    return ToxicityModel(automaton, innocent, _fit_logistic(np.log1p(found)[:, None], y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_terms``, the terms found with their places.

    Null and empty texts have no terms and get the lowest score. Columns of the two names are
    replaced; repeated rows each get the same result.
    """
    return find_terms(docs, model.automaton, model.innocent, text).withColumn("toxicity", model.score(F.col("toxic_terms")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents are kept out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = key_remainder("doc_id", 5) == 0
    model = fit_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_terms.spans").alias("n_terms"),
    )
