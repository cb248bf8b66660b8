"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pitchwire.llm.pii.boosting import BoostedTrees
from pitchwire.llm.pii.detector import find_pii, fit_detector, redact_pii
from pitchwire.llm.pii.examples import generate_annotated_examples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    uses_python_udf,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HELD_OUT_CASES = {
    "Please call (415) 555-0134 after six": "Please call [PHONE] after six",
    "Mon numéro est le 06 12 34 56 78.": "Mon numéro est le [PHONE].",
    "reach sam.doe [at] example [dot] net today": "reach [EMAIL] today",
    "Their SSN is 078-05-1120, they said": "Their SSN is [NATIONAL_ID], they said",
    "paid by amex 3782 822463 10005 yesterday": "paid by amex [CARD] yesterday",
    "😀 set password=0f3a9c4e7b21d58e6a and go": "😀 set password=[SECRET] and go",
    "seen from 2001:db8::ff00:42:8329 twice": "seen from [IP] twice",
    "IBAN DE89 3704 0044 0532 0130 00 bitte": "IBAN [IBAN] bitte",
    "a@b.example, 10.0.0.1 and 4111 1111 1111 1111": "[EMAIL], [IP] and [CARD]",
    "user@10.0.0.1 or +1 (555) 555-0100": "[EMAIL] or [PHONE]",
    "It was 2024-03-17 at 14:05:59, from 1998-2004": None,
    "see commit 3f786850e387550fdab836ed7e6dc881de23001b": None,
    "order 4820194736 cost a total 12 500 000, score 21-19": None,
    "Licensed under CC BY-NC 4.0. ISBN 978-3-16-148410-0": None,
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_annotated_examples(spark))


def test_spans_marked_certain_match_reference_patterns(spark, detector):
    rng = random.Random(5)
    fragments = [
        *"a@..+- (1_\n",
        "é😀",
        "25",
        "0256",
        "x@y.z",
        "1.2.3",
        "4111111111111111",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ]
    long_texts = ["7" * 50_000, "1 " * 50_000, "a@" + "b." * 20_000, "n@m.io " * 3000]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *random_texts, *long_texts]))
    result_df = find_pii(
        create_corpus_df(spark, texts, "spans", "kind", "start"), detector
    )
    assert not uses_python_udf(result_df)
    actual = collect_by_id(result_df)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in (
                re.finditer(pattern, text) if text and text != long_texts[0] else ()
            )
            if is_valid(kind, match[0])
        ]
        assert [
            (s["kind"], s["start"], s["end"])
            for s in actual[doc_id]["spans"]
            if s["certain"]
        ] == expected


def test_redacts_held_out_sentences_without_false_positives(spark, detector):
    redacted = collect_by_id(
        redact_pii(
            create_corpus_df(
                spark, dict(enumerate([*HELD_OUT_CASES, None])), "spans", "document"
            ),
            detector,
        )
    )
    assert [row["text"] for _, row in sorted(redacted.items())] == [
        *(expected or text for text, expected in HELD_OUT_CASES.items()),
        None,
    ]
    assert redacted[0]["spans"] == "spans"


def test_empty_table(spark, detector):
    assert find_pii(create_corpus_df(spark, {}), detector).count() == 0


def test_boosted_trees_are_calibrated_and_sql_probabilities_match(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (9000, 3))
    true_probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(9000) < true_probabilities
    model = BoostedTrees.fit(features[:6000], labels[:6000], n_trees=8).calibrated(
        features[6000:], labels[6000:]
    )
    assert np.abs(model.probability(features) - true_probabilities).mean() < 0.04
    rows = (
        table(spark, zip(features[:50].tolist()), "x array<int>")
        .selectExpr(model.probability_sql("x"))
        .collect()
    )
    assert [row[0] for row in rows] == pytest.approx(model.probability(features[:50]))
