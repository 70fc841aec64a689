"""Credentials in texts: three known formats and an entropy scan, in column expressions.

`find_secrets` reports spans in code points. Formats come from patterns. The
entropy scan looks at long unbroken strings: a window slides over each one while
the counts of its characters, and from them the Shannon entropy, are updated for
the one character that enters and the one that leaves. Strings of hexadecimal
digits and other strings have thresholds of their own, since their alphabets
allow different entropies. An allow-list suppresses what is known to be harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgate.llm.columns import let


@dataclass(frozen=True)
class Format:
    """A pattern of secrets; matches whose group `group` has under `min_length` characters are dropped."""

    kind: str
    pattern: str
    group: int
    min_length: int


FORMATS = (
    Format(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20),
    Format("hex", r"[0-9a-f]{24,}", 0, 24),
)

WINDOW = 24
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
HEX_ONLY = "^[0-9A-Fa-f]+$"
#: Least entropy in bits per character of a window that counts as random.
HEX_BITS, OTHER_BITS = 3.0, 3.9
#: Harmless strings: no digit at all, only digits and dashes, UUIDs, words for placeholders.
ALLOWED = (
    r"^[^0-9]+$",
    r"^[0-9_=+/-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|dummy|changeme|x{8}",
)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, value>>, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    their running length gives the positions.
    """
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
        steps = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("value"))

        def add(done: Column, step: Column) -> Column:
            start = done["at"] + step["gap"]
            end = start + F.length(step["value"])
            span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        begin = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
        return F.aggregate(steps, begin, add, lambda done: done["spans"])

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, empty).otherwise(placed(found)),
    )


def peak_entropy(token: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any `window` characters of `token`.

    `token` has at least `window` characters, all from ALPHABET.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def position(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))

    def step(state: Column, i: Column) -> Column:
        pair = F.struct(position(i).alias("in"), F.when(i > window, position(i - window)).otherwise(0).alias("out"))

        def moved(p: Column) -> Column:
            gained = F.get(state["counts"], p["in"])
            lost = F.get(state["counts"], p["out"]) + F.when(p["in"] == p["out"], 1).otherwise(0)
            total = (
                state["total"]
                + weight(gained + 1)
                - weight(gained)
                + F.when(p["out"] > 0, weight(lost - 1) - weight(lost)).otherwise(0.0)
            )
            counts = F.transform(
                state["counts"],
                lambda n, k: n + F.when(k == p["in"], 1).otherwise(0) - F.when(k == p["out"], 1).otherwise(0),
            )
            bits = F.log2(F.lit(float(window))) - total / window
            return F.struct(
                counts.alias("counts"),
                total.alias("total"),
                F.when(i >= window, F.greatest(state["peak"], bits)).otherwise(state["peak"]).alias("peak"),
            )

        return let(pair, moved)

    begin = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("peak"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.length(token)), begin, step, lambda state: state["peak"])


def _random_strings(text: Column) -> Column:
    """Candidate strings that are not allowed and have a window of high entropy."""

    def suspicious(m: Column) -> Column:
        value = m["value"]
        harmless = F.lit(False)
        for pattern in ALLOWED:
            harmless = harmless | value.rlike(pattern)
        least = F.when(value.rlike(HEX_ONLY), HEX_BITS).otherwise(OTHER_BITS)
        return F.when(harmless, False).otherwise(peak_entropy(value) >= least)

    return F.filter(matches(text, CANDIDATE), suspicious)


def _long_enough(known: Format) -> Callable[[Column], Column]:
    return lambda m: F.length(F.regexp_extract(m["value"], known.pattern, known.group)) >= known.min_length


def _as_spans(found: Column, kind: str) -> Column:
    return F.transform(
        found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a column per format and `random`, each an array of spans (kind, start, end).

    A null text has no spans. `random` holds what the entropy scan adds: it
    leaves out strings inside a span of a known format. Columns of `docs` with
    these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = {}
    for known_format in FORMATS:
        found = F.filter(matches(whole, known_format.pattern), _long_enough(known_format))
        spans[known_format.kind] = _as_spans(found, known_format.kind)
    known = docs.withColumns(spans | {"random": _as_spans(_random_strings(whole), "random")})
    base = F.concat(*[F.col(f.kind) for f in FORMATS])
    return known.withColumn(
        "random",
        F.filter("random", lambda r: ~F.exists(base, lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"]))),
    )


def joined(spans: Column) -> Column:
    """Spans as text, `kind:start:end` with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_start(*kinds: Column) -> Column:
    """All spans by start; where starts are equal, in the order of the arguments."""

    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s.alias("span")))

    tagged = [ranked(spans, rank) for rank, spans in enumerate(kinds)]
    return F.transform(F.array_sort(F.concat(*tagged)), lambda r: r["span"])
