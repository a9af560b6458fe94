"""Filter text over tracked runs, turned into column conditions.

A filter is one or more conditions joined by AND, such as
``tags.stage = 'evaluation' and metrics.mae <= 5``. Fields are ``tags.KEY``, ``params.KEY``,
``metrics.KEY`` and ``attributes.NAME``, the last for a run's header columns.
"""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators.tracking import run_summary

TEXT_COLUMNS = frozenset({"run_id", "experiment_id", "run_name", "status"})
TIME_COLUMNS = frozenset({"start_time", "end_time"})

_TEXT = r"'(?:[^']|'')*'"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?"
CONDITION = re.compile(
    rf"""\s*(?P<kind>tags|params|metrics|attributes)\.(?P<name>[^\s=!<>'(),]+)\s*
    (?: (?P<compare><=|>=|!=|=|<|>)\s*(?:(?P<text>{_TEXT})|(?P<number>{_NUMBER}))
      | (?<=\s)like\s*(?P<pattern>{_TEXT})
      | (?<=\s)(?P<without>not\s+)?in\s*\(\s*(?P<choices>{_TEXT}(?:\s*,\s*{_TEXT})*)\s*\) )
    \s*(?P<more>(?<=['\s)])and(?=\s)|\Z)""",
    re.I | re.X,
)
COMPARISONS = {"=": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


def _plain(quoted: str) -> str:
    return quoted[1:-1].replace("''", "'")


def _condition(m: re.Match) -> Column:
    """The condition of one match; ValueError if its field does not take that kind of value."""
    kind, name = m["kind"].lower(), m["name"]
    if kind == "attributes":
        name = name.lower()
        if name not in TEXT_COLUMNS | TIME_COLUMNS:
            raise ValueError(f"runs have no header field {name!r}")
    field = F.col(name) if kind == "attributes" else F.col(kind).getItem(name)
    if kind == "metrics" or name in TIME_COLUMNS and kind == "attributes":
        if m["number"] is None:
            raise ValueError(f"{kind}.{name} is compared with numbers")
        return COMPARISONS[m["compare"]](field.cast("double"), F.lit(float(m["number"])))
    if m["number"] is not None or m["compare"] not in (None, "=", "!="):
        raise ValueError(f"{kind}.{name} takes text with =, !=, LIKE, IN or NOT IN")
    if m["text"] is not None:
        return COMPARISONS[m["compare"]](field, F.lit(_plain(m["text"])))
    if m["pattern"] is not None:
        # A backslash stands for itself.
        return field.like(_plain(m["pattern"]).replace("\\", "\\\\"))
    found = field.isin([_plain(t) for t in re.findall(_TEXT, m["choices"])])
    return ~found if m["without"] else found


def parse_filter(text: str) -> tuple[Column, set[str]]:
    """The condition that a filter states over ``run_summary`` rows, and the metrics it reads.

    An absent or null field makes its condition false, also with != and NOT IN. Keywords may have
    any case; keys and values are taken as written. Text that is no filter raises ValueError.
    """
    conditions, metrics, at = F.lit(True), set(), 0
    while True:
        m = CONDITION.match(text, at)
        if m is None:
            raise ValueError(f"not a run filter at character {at + 1}: {text!r}")
        conditions &= F.coalesce(_condition(m), F.lit(False))
        if m["kind"].lower() == "metrics":
            metrics.add(m["name"])
        at = m.end()
        if not m["more"]:
            return conditions, metrics


def filter_runs(runs: DataFrame, metrics: DataFrame, filters: list[str]) -> DataFrame:
    """One row per filter and run that it matches.

    All filters are tried in one pass over the runs, and only metrics that a filter names are read.
    """
    parsed = {text: parse_filter(text) for text in filters}
    if not parsed:
        return runs.select(F.lit("").alias("filter"), "run_id", "experiment_id").limit(0)
    names = set().union(*(keys for _, keys in parsed.values()))
    named = metrics.where(F.col("key").isin(sorted(names)) if names else F.lit(False))
    hits = F.array_compact(F.array(*(F.when(matches, F.lit(text)) for text, (matches, _) in parsed.items())))
    return run_summary(runs, named).select(F.explode(hits).alias("filter"), "run_id", "experiment_id")
