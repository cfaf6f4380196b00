"""Test PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

import pytest

from staylens.llm import queries
from staylens.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    RECOGNIZERS,
    find_pii_spans,
    redact_pii,
)
from staylens.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id
from tests.support import to_sorted_tuples, write_rows


def passes_luhn(digits):
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_high_confidence_recognizers_match_reference_regexes(
    spark, sample_dir, tmp_path
):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1.2",
        "0256",
        "+",
        "+31 (0)",
        "4111 1111",
        "11111111",
        " ",
        "-",
        "😀",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(5000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(row.text for row in read_corpus(spark, sample_dir).collect()),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_rows(tmp_path / "documents.parquet", SCHEMAS["documents"], rows)
    actual = collect_by_id(queries.personal_data_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)


def test_redaction_uses_checksums_and_context(corpus):
    redactions = {
        "Mail jo@example.com or 192.0.2.1.": "Mail [EMAIL] or [IP].",
        "Pay 4111 1111 1111 1111, not 4111 1111 1111 1112": "Pay [CARD], not 4111 1111 1111 1112",
        "To GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "To [IBAN] or [IBAN]",
        "IBAN ES91 2100 0418 4502 0005 1332 2024": "IBAN [IBAN] 2024",
        "SC18 SSCB 1101 0000 0000 0000 1497 USD, nl91 abna 0417 1643 00": "[IBAN], [IBAN]",
        'api_key = "q7Zp2mXv91LkTb4R"; Password: hW8s-k2Lq!': 'api_key = "[SECRET]"; Password: [SECRET]',
        "Authorization: Bearer x9Kd.72hQ.pLw0": "Authorization: Bearer [SECRET]",
        "From 2001:db8::1 at 12:30:45": "From [IPV6] at 12:30:45",
        "My SSN is 078-05-1120": "My SSN is [SSN]",
        "Call (202) 555-0143": "Call [LOCAL_PHONE]",
        "Call +1 (202) 555-0143": "Call [PHONE]",
        "root@192.0.2.1 logged in": "[EMAIL] logged in",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "DE89370400440532013001",
        "Part 078-05-1120",
        "Sizes 202 555 0143",
        "1.2.3.256",
        "std::bad",
        "The key: understanding",
        'token = "xxxxxxxxxxxxxxx1"',
        "public key: q7Zp2mXv91LkTb4R",
    ]
    documents = corpus([*redactions, *clean_texts])
    actual = to_sorted_tuples(
        documents.union(documents).select("doc_id", redact_pii("text"))
    )
    assert [text for _, text in actual[::2]] == [
        *redactions.values(),
        *clean_texts,
    ] and actual[::2] == actual[1::2]


@pytest.mark.parametrize(
    ("text", "score"),
    [("1.2.3.4", 0.7), ("Host 1.2.3.4", 1.0), ("1.2.3.4 release", 0.5)],
)
def test_context_words_adjust_score(text, score):
    assert [
        span.score for recognizer in RECOGNIZERS for span in recognizer.spans(text)
    ] == [score]


def test_long_repetitive_texts_are_fully_scanned_in_linear_time(corpus):
    prefixes = [
        "a" * 10**6,
        "1" * 10**6,
        "0" * 10**6 + ".1.2",
        "1 " * 10**6,
        "+1" + " " * 10**6,
        "a." * 10**6,
    ]
    actual = corpus([f"{prefix} @ jo@example.com" for prefix in prefixes]).select(
        "doc_id", find_pii_spans("text", HIGH_CONFIDENCE_RECOGNIZERS)
    )
    assert [spans for _, spans in actual.sort("doc_id").collect()] == [
        [("email", len(prefix) + 3, len(prefix) + 17, 0.9)] for prefix in prefixes
    ]


def test_empty_table_returns_no_spans(corpus):
    assert corpus([]).select(find_pii_spans("text"), redact_pii("text")).collect() == []
