"""Rule-based quality filter: one Spark projection of text statistics and the thresholds over them.

Every statistic is a built-in column expression, so a corpus is judged in a single scan without
a shuffle. A word is a run of characters other than blank, tab and line breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.expressions import let
from headway.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for this are was on as at by from "
    "der die das und ist nicht ein eine zu von mit auf für den im sich "
    "le la les de des et un une en est que qui dans pour pas sur au par "
    "el los las y del se no lo por con para es"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= statistic <= high``."""

    statistic: str
    low: float = float("-inf")
    high: float = float("inf")


#: A text has to meet all of these.
RULES = (
    Rule("mean_word_length", 1.5, 20.0),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
    Rule("upper_case_ratio", high=0.6),
    Rule("exclaimed_word_ratio", high=0.3),
)


def _removed(text: Column, chars: str) -> Column:
    """How many of a text's characters belong to ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice.

    Each window becomes one long: its hash with the word's position in the low bits. Sorting brings
    equal windows together and leaves 49 bits of hash for a text of 20,000 words.
    """

    def sorted_windows(hashes: Column, bits: Column) -> Column:
        window = lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), window))

    def repeated(windows: Column, bits: Column) -> Column:
        name = lambda x: F.call_function("shiftright", x, bits)
        same = lambda x, other: F.coalesce(name(x) == name(other), F.lit(False))
        found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(place)))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
        add = lambda s, p: F.struct((s["n"] + p + 3 - F.greatest(p, s["upto"])).alias("n"), (p + 3).alias("upto"))
        return F.aggregate(places, start, add, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes).cast("long")))
        return let(bits, lambda b: let(sorted_windows(hashes, b), lambda w: covered(repeated(w, b))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition statistics of each text.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words inside a 3-word window that occurs at least
    twice in the text) and the ratios that ``RULES`` name. A null text counts as empty; ratios of
    an empty text are 0. Columns of these names that the input already has are replaced. Repeated
    rows each get their own result.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blank = r"[ \t-\r]+"
    words = F.filter(F.split(body, blank), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    stats = docs.withColumns({"_words": words, "_lines": lines, "_chars": body})
    stats = stats.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate("_chars", BLANKS, "")).cast("long"),
            "n_symbols": _removed(F.col("_chars"), SYMBOLS),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_n_lines": F.size("_lines"),
            "_stop": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
            "_upper": F.length(F.regexp_replace("_chars", r"[^\p{Lu}]+", "")),
            "_letters": F.length(F.regexp_replace("_chars", r"[^\p{L}]+", "")),
            "_exclaimed": F.size(F.filter("_words", lambda w: F.endswith(w, F.lit("!!")))),
            "n_repeat_words": _repeated_words(F.col("_words")),
        }
    )

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return stats.withColumns(
        {
            "mean_word_length": ratio("word_chars", "n_words"),
            "symbols_per_word": ratio("n_symbols", "n_words"),
            "stop_word_ratio": ratio("_stop", "n_words"),
            "dup_line_ratio": ratio("n_dup_lines", "_n_lines"),
            "upper_case_ratio": ratio("_upper", "_letters"),
            "exclaimed_word_ratio": ratio("_exclaimed", "n_words"),
        }
    ).drop(*[c for c in stats.columns if c.startswith("_") and c not in docs.columns])


def apply_rules(
    docs: DataFrame,
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept`` to each text.

    A text fails the base check when it is shorter than ``min_words`` words or when more than
    ``max_repeat_percent`` percent of its words lie in repeated 3-word windows. ``kept`` is true for
    a text that passes it and every rule. Empty and null texts fail the base check.
    """
    stats = text_statistics(docs, text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    passed = ~failed
    for rule in rules:
        passed = passed & F.col(rule.statistic).between(rule.low, rule.high)
    return stats.withColumns({"base_failed": failed, "kept": passed})


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict and base statistics of every document."""
    judged = apply_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "stop_word_ratio", "upper_case_ratio",
    )
