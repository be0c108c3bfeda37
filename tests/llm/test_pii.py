"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from platetrace.llm import pii, queries
from platetrace.llm.boosting import BoostedTrees
from platetrace.llm.pii_examples import generate_synthetic_examples
from tests.comparison import physical_plan, collect_sorted
from tests.llm import corpora


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(product, 10)) for product in weighted_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), priority, f"{pii_type}:{match.start()}:{match.end()}")
        for priority, (pii_type, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    docs = pii.redact(
        pii.find_personal_data(corpora.make_documents_df(spark, texts), detector)
    )
    return [text for _, text in collect_sorted(docs.select("doc_id", "text"))]


def test_rule_based_spans_match_reference_implementation(spark, small_dir, tmp_path):
    rng = Random(0)
    parts = [
        *" .-+@_(\n😀",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111 ",
        "0000",
        "+49 30",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [None, "", "a@b.c_d@e.f", "1" * 30 + ".1.1.1"]
    texts += corpora.texts_by_id(small_dir).values()

    rows = collect_sorted(
        queries.personal_data(
            spark, corpora.write(tmp_path, documents=enumerate(texts))
        )
    )

    assert len(rows) == len(texts)
    for text, (_, *counts, digest, spans) in zip(texts, rows):
        expected = reference_spans(text or "")
        assert counts == [
            sum(span.startswith(pii_type) for span in expected) for pii_type in RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
    assert all(sum(row[n] for row in rows) > 5 for n in range(1, 5))


def test_ambiguous_spans_are_classified_by_format_and_context(spark, detector):
    key = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
    expected_redactions = {
        "Please call 030/1234567 today": "Please call [PHONE] today",
        "Reach us at (212) 555-0147.": "Reach us at [PHONE].",
        "ask jo [at] example [dot] org for it": "ask [EMAIL] for it",
        "SSN: 123 45 6789": "SSN: [SSN]",
        "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
        "was born on 14.03.1985 in Ulm": "was born on [BIRTHDATE] in Ulm",
        f'token = "{key}"': 'token = "[SECRET]"',
        "from 2001:db8:85a3::8a2e came": "from [IP] came",
        "mistyped 4111 1111 1111 1112 here": "mistyped [CARD] here",
    }
    non_pii_texts = [
        "your order 4111 1111 1111 1112 has shipped",
        "published 14.03.1985 in Ulm",
        f"see commit {key} for details",
        "about 83166711 people live there",
        "the years 1914-1918, at 12:30:45",
    ]

    redacted = redact_texts(spark, detector, [*expected_redactions, *non_pii_texts])

    assert redacted == [*expected_redactions.values(), *non_pii_texts]


def test_recall_and_precision_on_held_out_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 8000).subtract(
        generate_synthetic_examples(spark)
    )
    rows = pii.find_personal_data(
        held_out.withColumnRenamed("spans", "truth"), detector
    ).collect()

    expected = {(row.text, *span) for row in rows for span in row.truth}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.spans}

    assert len(expected & predicted) >= 0.95 * len(expected) and len(
        expected & predicted
    ) >= 0.9 * len(predicted)


def test_redaction_merges_overlaps_and_uses_code_point_offsets(spark, detector):
    texts = ["﻿😀 10.0.0.1@example.org﻿é a@b.c", None, "", "clean"]

    redacted = redact_texts(spark, detector, texts)

    assert redacted == ["﻿😀 [EMAIL]﻿é [EMAIL]", None, "", "clean"]


def test_very_long_texts_do_not_hang_or_overflow_stack(spark, detector):
    non_pii_texts = [
        "a" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + "(" * 300_000,
    ]
    texts = [*non_pii_texts, "é a@b.c " * 20_000, "a@b" + ".c" * 100_000]

    assert redact_texts(spark, detector, texts) == [
        *non_pii_texts,
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]


def test_detection_plan_has_no_python_udf_or_shuffle(spark, detector, small_dir):
    docs = corpora.with_colliding_columns(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )

    redacted = pii.redact(pii.find_personal_data(docs, detector))

    assert not re.search("Python|Arrow|Exchange", physical_plan(redacted))
    corpora.assert_colliding_columns_preserved(redacted)


def test_boosted_tree_sql_probabilities_match_python(spark):
    features = np.random.default_rng(0).normal(size=(900, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = BoostedTrees.fit(features[:600], labels[:600], trees=20, depth=3)
    model = model.calibrated(features[600:], labels[600:])
    df = spark.createDataFrame(enumerate(features.tolist()), "n int, x array<double>")

    probabilities = [
        probability
        for _, probability in collect_sorted(
            df.selectExpr("n", model.probability_sql("x"))
        )
    ]

    assert probabilities == pytest.approx(model.probabilities(features))
    assert np.mean((np.array(probabilities) > 0.5) == labels) > 0.95


def test_fit_detector_rejects_examples_without_both_classes(spark):
    with pytest.raises(ValueError, match="too few"):
        pii.fit_detector(generate_synthetic_examples(spark, 1))
