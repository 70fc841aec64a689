"""Personal data spans against plain patterns. All names, numbers and addresses here are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from tabgate.llm import pii, queries

TEXTS = [
    None, "", "no data here", "é jo.doe+x@mail.example.com, @x.com a@b a@b.c@d.e.f", "1.2.3.4.5.6.7.8 999.1.1.1 00010.0.0.1",
    "4111 1111 1111 1111 and 4111111111111112 or 4111-1111-1111-1111-9", "+1 (017) 555-7713 +12 +49 30 1234567890123456",
    "a" * 200_000 + "1" * 200_000, "jo@example.com " * 2_000, "x@y@z.com@w.org",
]


def by_hand(text):
    text = text or ""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]{1,99}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number)))
        if 16 <= len(number) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


@pytest.mark.parametrize("text", TEXTS)
def test_known_formats(text):
    assert pii.known_spans(text or "") == by_hand(text)


def test_query_over_a_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = by_hand(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _, _ in expected) for kind in pii.BASE_KINDS)


@pytest.fixture(scope="module")
def judge(spark, sf001):
    return pii.train_judge(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_trees_tell_new_examples_apart(judge):
    examples = pii.labelled_examples(["some other words that were not seen in training " * 5], 2_000, seed=99)
    scores = judge.scores(np.array(examples["features"].tolist()))
    chosen = scores >= examples["kind"].map(judge.thresholds).to_numpy()
    right = examples["label"].to_numpy() == 1
    assert (chosen & right).sum() / chosen.sum() > 0.93
    assert (chosen & right).sum() / right.sum() > 0.8


def test_redaction_changes_only_personal_data(spark, judge):
    rows = [(i, t, "en") for i, t in enumerate([None, "", "plain 12 words", "call (017) 555-7713 or write jo@example.com now", "on date 2024-01-15 it rained"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r.text for r in pii.redact(docs, judge=judge).collect()}
    assert got == {0: None, 1: "", 2: "plain 12 words", 3: "call [NUMBER] or write [EMAIL] now", 4: "on date 2024-01-15 it rained"}


def test_numbers_side_by_side(judge):
    # The card and phone numbers are made up for the test.
    for text, wanted in [
        ("card 4111 1111 1111 1111 12/25 123", ["4111 1111 1111 1111"]),
        ("phone 555-123-4567 555-987-6543", ["555-123-4567", "555-987-6543"]),
        ("phone 555-123-4567 2nd floor", ["555-123-4567"]),
    ]:
        assert set(wanted) <= {text[start:end] for _, start, end in pii.candidates(text)}
        left = pii.redacted(text, judge)
        assert not any(part in left for number in wanted for part in re.findall("[0-9]{3,}", number)), left


def test_empty_table(spark, judge):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pii.redact(docs).count() == 0
