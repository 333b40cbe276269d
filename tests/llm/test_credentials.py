"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

import random
import re

import pytest

from swapflow.llm.credentials import with_secrets
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents
from tests.support.compare import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def base_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan_secrets(spark, docs: list[Doc]) -> list:
    return with_secrets(documents(spark, docs), "doc_id", "source").collect()


@pytest.mark.usefixtures("any_limits")
def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *[
            "token",
            "PassWord",
            "api_key",
            "apikey",
            "toKen",
            "=",
            ": ",
            '"',
            "'",
            " ",
            "\n",
        ],
        *[
            "AKIA",
            "Q7Z2M4X8",
            "0a1b2c3d4e5f6a7b",
            "short",
            "\U0001f600",
            "é",
            "token: token: ",
        ],
    ]
    rng = random.Random(4)
    docs = [
        *EDGE_CASE_DOCS,
        *[Doc(doc_id, "".join(rng.choices(fragments, k=200))) for doc_id in range(60)],
        *[Doc(100, "\U0001f600 secret='0a1b2c3d4e5f6a7b0a1b2c3d4e5f6a7b' " * 3000)] * 2,
    ]
    actual = [
        (row.doc_id, [secret[:3] for secret in row.secrets if secret.kind != "opaque"])
        for row in scan_secrets(spark, docs)
    ]
    assert_same_rows(actual, [(doc.doc_id, base_spans(doc.text)) for doc in docs])


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    private_secret = "Zq8vT2xLm4Rk9WbN5yHc7Pd"
    shared_secret = "Hn3Js6Vw1Yb8Ue5Tr0Xk2Mq"
    docs = [
        Doc(1, f"use {private_secret} or {shared_secret}", source="ann"),
        Doc(2, f"token = {private_secret}", source="ann"),
        Doc(2, f"token = {private_secret}", source="ann"),
        Doc(3, f"secret: {shared_secret}", source="bob"),
        Doc(4, f"{shared_secret} password=changeme1", source=None),
        *[
            Doc(doc_id, "passwd=x7Kq2mVz", source=f"fork{doc_id % 2}")
            for doc_id in range(10, 20)
        ],
    ]
    secrets_by_doc = {
        row.doc_id: list(map(tuple, row.secrets)) for row in scan_secrets(spark, docs)
    }
    assert secrets_by_doc[1] == [("opaque", 4, 27, 4, 2, 1, "live")]
    assert secrets_by_doc[2] == [("assign", 0, 31, 8, 2, 1, "live")]
    assert secrets_by_doc[3] == [("assign", 0, 31, 8, 3, 3, "copied")]
    assert secrets_by_doc[4] == [("assign", 24, 42, 33, 1, 1, "placeholder")]
    assert secrets_by_doc[10] == [("assign", 0, 15, 7, 10, 2, "copied")]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(spark, []) == []
