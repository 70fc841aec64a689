"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a condition on a few measures of the text. Rules differ in cost
(finding repeated word windows costs many times a symbol count) and in how much
they reject, so `order_rules` measures both on a sample and puts the rule with
the most rejections per second first. The cascade is one CASE expression: a
document that a rule rejects is not seen by the rules behind it. The order
changes the running time and which rule is named, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgate.llm.columns import free_name, let, stored

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"


def split_words(text: Column) -> Column:
    """The words of a text, none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), "")


def _word_chars(text: Column, words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def _symbols(text: Column, words: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SYMBOLS.replace("[", "[^") + "+", "")).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _duplicate_lines(text: Column, words: Column) -> Column:
    return let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _repeated_words(text: Column, words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text.

    The windows' hashes are sorted, so equal ones are neighbours; texts whose
    hashes are all distinct, most of any corpus, skip that step.
    """

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashed: Column) -> Column:
        placed = F.array_sort(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            spread = F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
            return F.size(F.array_distinct(F.flatten(spread)))

        return let(placed, repeated)

    def count(w: Column) -> Column:
        return let(
            hashes(w),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
        )

    return F.when(F.size(words) < 4, 0).otherwise(let(words, count)).cast("long")


#: What rules can ask about a text, each from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": _word_chars,
    "n_symbols": _symbols,
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _repeated_words,
    "n_lines": lambda text, words: F.size(_lines(text)).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document if `rejects`, given its measures by name, is true."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 50),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: m["n_symbols"] * 10 > m["n_words"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(m["n_words"] * 2, m["n_words"] * 12)),
    Rule("duplicate_lines", lambda m: m["n_dup_lines"] * 2 > m["n_lines"]),
)


class _Lazy(Mapping):
    """Measures of a text as expressions, built when a rule asks for them."""

    def __init__(self, text: Column, words: Column) -> None:
        self._of = text, words

    def __getitem__(self, name: str) -> Column:
        return MEASURES[name](*self._of)

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self) -> int:
        return len(MEASURES)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 2_000, seed: int = 7
) -> list[Rule]:
    """`rules` by falling number of rejections per second.

    About `sample_rows` random documents, written to the checkpoint folder
    once, are tested against every rule; the time of a query that only reads
    them is taken off. An empty table keeps the given order.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / total), seed)
    sample = stored(sample.select("text", split_words(F.col("text")).alias("words")), "rule-sample")
    measures = _Lazy(F.col("text"), F.col("words"))

    def timed(condition: Column) -> tuple[float, int]:
        started = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - started, hits

    reading = min(timed(F.length("text") < 0)[0] for _ in range(2))
    gain = {}
    for rule in rules:
        seconds, hits = min(timed(rule.rejects(measures)) for _ in range(2))
        gain[rule.name] = hits / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """Name of the first rule in order that rejects, null if none does."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.rejects(measures), F.lit(rule.name))
    return verdict


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """`docs` with a column `rejected_by`: the rule that rejected the row, null if it may stay.

    A null text counts as empty and fails the length rule. Repeated rows are
    judged alike; an existing column `rejected_by` is replaced.
    """
    ordered = order_rules(docs, rules, text)
    words = free_name(docs.columns, "words")
    split = docs.withColumn(words, split_words(F.col(text)))
    return split.withColumn("rejected_by", first_rejection(ordered, _Lazy(F.col(text), F.col(words)))).drop(words)


def measure(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's measures with the verdict of the base rules and of all rules.

    All measures are wanted here, so the cascade decides on the columns that
    hold them instead of working them out again.
    """
    words = docs.select("doc_id", "text", split_words(F.col("text")).alias("words"))
    of_text = _Lazy(F.col("text"), F.col("words"))
    table = words.select("doc_id", *[of_text[name].alias(name) for name in MEASURES])
    held = {name: F.col(name) for name in MEASURES}
    ordered = order_rules(docs, rules)
    return table.select(
        *(name for name in table.columns if name != "n_lines"),
        first_rejection(BASE_RULES, held).isNotNull().alias("base_failed"),
        first_rejection(ordered, held).isNull().alias("kept"),
        "n_lines",
    )
