"""Tests for PII and quasi-identifier redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from hashlib import sha256

import pytest

from habitline.llm.queries import personal_data_spans
from habitline.llm.sanitise import DisclosurePolicy, compute_disclosure_scores, sanitise
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    assign_doc_ids,
    make_random_text,
    read_rows,
    write_corpus,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def reference_pii_findings(text):
    spans = sorted(
        (match.start(), type_index, f"{pii_type}:{match.start()}:{match.end()}")
        for type_index, (pii_type, pattern) in enumerate(PII_PATTERNS.items())
        if pii_type != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    )
    counts = [sum(type_index == i for _, type_index, _ in spans) for i in range(4)]
    return *counts, sha256(",".join(span for _, _, span in spans).encode()).hexdigest()


def test_pii_detection_matches_reference_regexes(spark, tmp_path, medium_dir):
    rng = random.Random(1)
    fragments = [
        *" .-+@_(😀",
        "1",
        "0",
        "255",
        "256",
        "a@b.c",
        "10.0.0.1",
        "+1 (555) ",
        "010-0199",
    ]
    fragments += ["4111 1111 1111 1111", "0000000", "1.1."]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    texts += [text for (text,) in read_rows(medium_dir, "documents", "text")]
    result_df = personal_data_spans(
        spark, write_corpus(tmp_path, assign_doc_ids(texts))
    ).drop("spans")
    assert rows(result_df) == [
        (n, *reference_pii_findings(text or "")) for n, text in enumerate(texts)
    ]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "7" * 300_000 + ".",
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000,
    ]
    texts.append("x 10.0.0.1 " * 3000)
    result_df = sanitise(make_corpus_df(spark, assign_doc_ids(texts))).selectExpr(
        "doc_id", "size(spans)", "text"
    )
    assert rows(result_df) == [
        *[(n, 0, texts[n]) for n in range(3)],
        (3, 1, "<email>."),
        (4, 3000, "x <ip> " * 3000),
    ]


@pytest.fixture
def letters(spark):
    texts = [
        "Ask Quillon at Zyxco: q@mail.example " + "or at the desk " * 4 + "of QUILLON",
        "Q@Mail.Example is the box of Quillon at Zyxco in Springfield",
        "the desk of +1 555 010.0.0.199",
        *["ask the quick desk at the box or in Springfield, it is of use"] * 29,
    ]
    return make_corpus_df(spark, assign_doc_ids(texts))


def test_disclosure_is_mutual_information_over_self_information(letters):
    scores = {
        row.clue: row.disclosure for row in compute_disclosure_scores(letters).collect()
    }
    assert scores["quillon"] == scores["zyx*"] == pytest.approx(1)
    assert (
        scores["at"]
        == scores["qui*"]
        == pytest.approx(math.log(32 / 31) / math.log(32 / 2))
    )
    assert scores["the"] == pytest.approx(0)
    assert "springfield" not in scores


def test_quasi_identifiers_are_generalised_or_redacted(letters, either_join):
    actual = rows(sanitise(letters))
    assert [text for _, _, text in actual[:3]] == [
        "Ask qui* at <removed>: <email> " + "or at the desk " * 4 + "of qui*",
        "<email> is the box of qui* at <removed> in Springfield",
        "the desk of <phone>",
    ]
    assert [span[:3] for span in actual[2][1]] == [("phone", 12, 30), ("ip", 19, 30)]
    assert not any(spans for _, spans, _ in actual[3:])


def test_redacts_all_quasi_identifiers_in_long_document(spark):
    entries = range(2000)
    contact_list = "".join(
        f"😀 {make_random_text(n, 10)} {n}@0.0 the\n" for n in entries
    )
    actual = rows(
        sanitise(
            make_corpus_df(spark, assign_doc_ids([contact_list] * 2 + ["the"] * 30))
        ).drop("spans")
    )
    redacted_text = f"😀 {'<removed> ' * 10}<email> the\n" * len(entries)
    assert [text for _, text in actual] == [redacted_text] * 2 + ["the"] * 30


def test_terms_below_min_documents_are_not_redacted(letters):
    actual = rows(sanitise(letters, DisclosurePolicy(min_documents=3)))
    assert actual[1][2] == "<email> is the box of Quillon at Zyxco in Springfield"
