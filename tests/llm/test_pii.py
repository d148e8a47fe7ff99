"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from depthline.llm.pii import find_pii, fit_pii, redact
from depthline.llm.pii_examples import generate_examples
from depthline.llm.queries import pii_findings
from tests.llm.support import (
    make_documents,
    sort_rows,
    physical_plan,
    read_shared_table,
)
from tests.support import data_dir


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_examples(spark))


def redact_texts(spark, model, texts):
    pii_df = find_pii(make_documents(spark, enumerate(texts)), model)
    rows = pii_df.select("doc_id", redact(F.col("text"), F.col("pii_spans"))).collect()
    return [text for _, text in sorted(rows)]


def test_pii_findings_match_reference_on_shared_dataset(spark):
    texts = read_shared_table("sf0.01", "documents").set_index("doc_id").text
    findings_df = pii_findings(spark, data_dir("sf0.01"))
    assert not re.search("Python|Exchange", physical_plan(findings_df))
    rows = findings_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(s.startswith(k) for s in expected_spans) for k in REFERENCE_PATTERNS
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == text.lower().count('token = "')
        assert re.search("[0-9]", text) or not row.spans


def test_rule_based_spans_match_reference_on_edge_cases(spark, model):
    rng = random.Random(10)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "1",
        "25",
        "300",
        "1.2.3",
        " ",
        "-",
        "+4",
        "(",
        "😀",
        "_",
        "\n",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "x@y.z", "0000"]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(400)]
    rows = [
        *enumerate([*texts, None, "a@b.c_d@e.f"]),
        (None, texts[50]),
        (None, texts[50]),
    ]
    actual = [
        (row.doc_id, sorted(tuple(span[:3]) for span in row.pii_spans if span.certain))
        for row in find_pii(
            make_documents(spark, rows, "pii_spans", "span"), model
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, sorted(find_reference_spans(text))) for doc_id, text in rows
    )


def test_context_disambiguates_pii_candidates(spark, model):
    key = "3f9a0c7be1d24f6a8b5c09e7d3a1f4b2c6e8d0a7"
    pii_cases = {
        f'auth token = "{key}"': 'auth token = "[SECRET]"',
        "please call 4155550132 today": "please call [PHONE] today",
        "we are at (415) 555-0132.": "we are at [PHONE].",
        "her SSN is 123-45-6789": "her SSN is [NATIONAL_ID]",
        "jo [at] example [dot] org knows": "[EMAIL] knows",
        "pay DE89370400440532013000 now": "pay [IBAN] now",
        "amex 3782 822463 10005": "amex [CARD]",
        "seen at 2001:db8::8a2e:370:7334": "seen at [IP]",
    }
    non_pii_texts = [
        f"see commit {key}",
        "your order 4155550132 has shipped",
        "at 12:30:45 on 2024-01-31",
        "Donaudampfschifffahrtsgesellschaft 1829",
        "pi is 3.141592653589793",
    ]
    assert redact_texts(spark, model, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_redaction_handles_overlapping_spans_and_large_inputs(spark, model):
    cases = {
        None: None,
        "": "",
        "﻿😀 a@b.c﻿ é 10.0.0.1": "﻿😀 [EMAIL]﻿ é [IP]",
        "+1 415 555 0132@x.org!": "[PHONE]!",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    cases |= {text: text for text in ("1" * 200_000, "a" * 200_000 + " @")}
    cases["a@" + "b." * 100_000 + "c"] = "[EMAIL]"
    assert redact_texts(spark, model, list(cases)) == list(cases.values())


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert find_pii(make_documents(spark, []), model).count() == 0
    untrained_model = fit_pii(generate_examples(spark, 0))
    assert redact_texts(spark, untrained_model, ["a@b.c, call 4155550132"]) == [
        "[EMAIL], call 4155550132"
    ]
