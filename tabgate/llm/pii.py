"""Personal data in texts: four known formats, and candidates judged by boosted trees.

The formats (email, ip, card, phone) are found by pattern and checked by their
digits. Beside them, generators with high recall propose spans that may overlap:
any digit groups side by side that have 7 to 19 digits together, and addresses
with "at" and "dot" spelled out. Gradient-boosted trees judge these by their format and by the words around
them; a threshold calibrated on held-out examples for each generator selects
what is personal.

No corpus comes with such labels. The trees learn from examples made for them:
identifiers and look-alikes in usual formats (all invented), put into texts of
the corpus itself.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "address")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: Corpus texts that lend their words to the training examples.
TRAINING_TEXTS = 2_000
EXAMPLES = 6_000
PRECISION = 0.97

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBERS = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9]++(?![A-Za-z])(?:[\x20()./-]{1,2}[0-9]++(?![A-Za-z]))*+")
GROUP = re.compile(r"[+(]?[0-9]+")
JOINED_BEFORE, JOINED_AFTER = re.compile(r"([0-9]+)([\x20()./-]{1,2})\Z"), re.compile(r"([\x20()./-]{1,2})([0-9]+)")
ADDRESS = re.compile(
    r"\b[A-Za-z0-9_.-]{1,64}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z0-9-]{1,63}){1,5}"
)
PERSONAL_CUES = re.compile(r"(?i)\b(?:tel|phone|call|mobile|cell|fax|contact|reach|e-?mail|write|card|account|ssn|security)\b")
OTHER_CUES = re.compile(r"(?i)\b(?:order|version|isbn|date|price|page|invoice|total|population|item|release|since|build)\b")


def digits(value: str) -> str:
    return "".join(re.findall("[0-9]+", value))


def luhn(number: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(int(d) for d in number[::-2]) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each found from its @ sign, so that long runs of letters cost no retries."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four formats, by kind and then start."""
    spans = [("email", start, end) for start, end in emails(text)]
    if re.search("[0-9]", text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if 16 <= len(number := digits(m[0])) <= 19 and luhn(number):
                spans.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 8 <= len(digits(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Every run of whole digit groups with 7 to 19 digits; runs overlap, since numbers may stand side by side."""
    for m in NUMBERS.finditer(text):
        groups = [(g.start(), g.end(), len(g[0].lstrip("+("))) for g in GROUP.finditer(text, *m.span())]
        for i, (start, _, _) in enumerate(groups):
            total = 0
            for _, end, size in groups[i : i + 19]:
                total += size
                if total > 19:
                    break
                if total >= 7:
                    yield start, end


def candidates(text: str) -> list[tuple[str, int, int]]:
    found = []
    if re.search("[0-9]", text):
        found = [("number", *span) for span in numbers(text)]
    if "dot" in text:
        found += [("address", *m.span()) for m in ADDRESS.finditer(text)]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a candidate, digits that adjoin it, and cue words in the 40 characters before it."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    groups = [len(g) for g in re.findall("[0-9]+", value)] or [0]
    left, right = JOINED_BEFORE.search(before), JOINED_AFTER.match(text, end, end + 40)
    return [
        float(x)
        for x in (
            kind == "address",
            sum(groups),
            len(groups),
            max(groups),
            groups[0],
            groups[-1],
            *(value.count(c) for c in "+(-./ "),
            luhn(digits(value)) if sum(groups) > 1 else 0,
            bool(re.match(r"(?:19|20)[0-9]{2}(?![0-9])", value)),
            bool(PERSONAL_CUES.search(before)),
            bool(OTHER_CUES.search(before)),
            bool(re.search(r"[$€£#]\s?$", before)),
            len(re.findall(r"(?i)[(\[](?:at|dot)", value)),
            len(left[1]) if left else 0,
            len(right[2]) if right else 0,
            bool(left and left[2] != " "),
            bool(right and right[1] != " "),
        )
    ]


def _example(rng: random.Random, words: list[str]) -> tuple[str, str, bool]:
    """A cue word or any other, and an invented identifier or look-alike to follow it."""

    def n(pattern: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), pattern)

    personal = rng.random() < 0.5
    name, host = (re.sub("[^A-Za-z]", "", rng.choice(words)) or "kim" for _ in range(2))
    if personal:
        value, cues = rng.choice([
            (n("(###) ###-####"), "call phone tel contact"), (n("###-###-####"), "phone mobile fax reach"),
            (n("0### #######"), "tel mobile call"), (n("### ## ####"), "ssn security"), (n("###-##-####"), "ssn security"),
            (n("################"), "card account"), (n("#### #### #### ####"), "card account"),
            (f"{name} (at) {host} (dot) com", "mail write contact"), (f"{name}[at]{host}[dot]org", "email reach"),
            (f"{name} at {host} dot com", "email write contact"),
        ])
    else:
        value, cues = rng.choice([
            (n("20##-0#-1#"), "date since release"), (n("1#/0#/20##"), "date since"), (n("20##-0#-1# 1#.3#"), "date build"),
            (n("#######"), "order item population"), (n("########"), "invoice order total"), (n("978-#-##-######-#"), "isbn"),
            (n("19## - 20##"), "since page"), (n("1#.#.####.##"), "version build"), (n("#########.##"), "total price"),
            (f"{name} at {host} dot {rng.choice(words)}", "page item"),
        ])
    cue = rng.choice(cues.split()) if rng.random() < 0.7 else rng.choice(words)
    return cue, value, personal


def labelled_examples(texts: list[str], count: int = EXAMPLES, seed: int = 11) -> pd.DataFrame:
    """Candidates found in made-up examples amid the words of `texts`, with features and label.

    Some examples stand side by side. Only a whole identifier is personal, not a part of it or a run across two.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        words = (rng.choice(texts)[:5_000].split() if texts else []) or ["text"]
        cue, value, personal = _example(rng, words)
        at = rng.randrange(len(words))
        text, after = " ".join([*words[max(0, at - 8) : at], cue, ""]), " ".join(words[at : at + 8])
        first = len(text)
        labels = {(first, first + len(value)): personal}
        text += value
        if rng.random() < 0.3:
            _, value, personal = _example(rng, words)
            labels[len(text) + 1, len(text) + 1 + len(value)] = personal
            text += f" {value}"
        last = len(text)
        text += f" {after}"
        for kind, start, end in candidates(text):
            if first <= start and end <= last:
                rows.append((kind, features(text, kind, start, end), float(labels.get((start, end), False))))
    return pd.DataFrame(rows, columns=["kind", "features", "label"])


@dataclass(frozen=True)
class Judge:
    """Boosted trees as arrays (one row a tree) and the score from which each generator's spans are personal."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    thresholds: dict[str, float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Sum over the trees of the leaf that each row falls into."""
        total = np.zeros(len(rows))
        for tree in range(len(self.feature)):
            node = np.zeros(len(rows), int)
            while (inner := self.left[tree, node] > 0).any():
                low = rows[np.arange(len(rows)), self.feature[tree, node]] <= self.split[tree, node]
                node = np.where(inner, np.where(low, self.left[tree, node], self.right[tree, node]), node)
            total += self.value[tree, node]
        return total


def _as_arrays(model) -> list[np.ndarray]:
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        nodes: list[list[float]] = []

        def add(node, nodes=nodes, weight=weight) -> int:
            at = len(nodes)
            nodes.append([0, 0.0, 0, 0, node.prediction() * weight])
            if node.subtreeDepth() > 0:
                nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
                nodes[at][2] = add(node.leftChild())
                nodes[at][3] = add(node.rightChild())
            return at

        add(tree._java_obj.rootNode())
        trees.append(nodes)
    size = max(map(len, trees))
    table = np.array([nodes + [[0.0] * 5] * (size - len(nodes)) for nodes in trees])
    return [table[:, :, i].astype(float if i in (1, 4) else int) for i in range(5)]


def train_judge(docs: DataFrame, text: str = "text", precision: float = PRECISION) -> Judge:
    """Fit the trees on two thirds of the examples, calibrate thresholds on the rest.

    A generator's threshold is the lowest score above which at least
    `precision` of its held-out candidates are personal.
    """
    sample = docs.where(F.col(text).isNotNull()).select(F.substring(text, 1, 5_000)).limit(TRAINING_TEXTS)
    examples = labelled_examples([row[0] for row in sample.collect()])
    held_out = np.arange(len(examples)) % 3 == 0
    table = docs.sparkSession.createDataFrame(examples[~held_out][["features", "label"]]).repartition(2)
    table = table.select(array_to_vector("features").alias("features"), "label")
    arrays = _as_arrays(GBTClassifier(maxIter=15, maxDepth=4, seed=3).fit(table))
    judge, rest = Judge(*arrays, {}), examples[held_out]
    scores = judge.scores(np.array(rest["features"].tolist()))
    for kind in KINDS[len(BASE_KINDS) :]:
        own = (rest["kind"] == kind).to_numpy()
        order = np.argsort(-scores[own])
        ranked, labels = scores[own][order], rest["label"].to_numpy()[own][order]
        ends = np.append(ranked[1:] < ranked[:-1], True)[: len(ranked)]  # equal scores are chosen together
        good = np.flatnonzero(ends & (np.cumsum(labels) >= precision * np.arange(1, len(labels) + 1)))
        judge.thresholds[kind] = float(ranked[good[-1]]) if len(good) else float("inf")
    return judge


def added_spans(text: str, known: list[tuple[str, int, int]], judge: Judge) -> list[tuple[str, int, int]]:
    """Candidates judged personal that overlap no known span and lie in no other such candidate."""
    free = [c for c in candidates(text) if not any(c[1] < end and start < c[2] for _, start, end in known)]
    if not free:
        return []
    scores = judge.scores(np.array([features(text, *c) for c in free]))
    chosen, reached = [], {}
    personal = [c for c, score in zip(free, scores, strict=True) if score >= judge.thresholds[c[0]]]
    for kind, start, end in sorted(personal, key=lambda c: (KINDS.index(c[0]), c[1], -c[2])):
        if end > reached.get(kind, 0):
            chosen.append((kind, start, end))
            reached[kind] = end
    return chosen


def personal_spans(text: str | None, judge: Judge) -> list[tuple[str, int, int]]:
    """All personal data of a text by kind and then start, in code points, end exclusive."""
    if not text:
        return []
    known = known_spans(text)
    return known + added_spans(text, known, judge)


def find_personal_data(docs: DataFrame, text: str = "text", judge: Judge | None = None) -> Column:
    """A column with the personal spans of `text`, an array of (kind, start, end); empty for a null."""
    shared = docs.sparkSession.sparkContext.broadcast(judge or train_judge(docs, text))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t, shared.value)] for t in texts])

    return spans(F.col(text))


def redacted(text: str | None, judge: Judge) -> str | None:
    """`text` with every personal span replaced by its kind in brackets; of overlapping spans the first counts."""
    pieces, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in personal_spans(text, judge)):
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(pieces) + text[at:] if pieces else text


def redact(docs: DataFrame, text: str = "text", judge: Judge | None = None) -> DataFrame:
    """`docs` with personal data in `text` replaced; texts without any, nulls and all other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(judge or train_judge(docs, text))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, shared.value) for t in texts], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))
