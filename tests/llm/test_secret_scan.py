"""Test secret scanning against plain regular expressions. All credentials here are fake."""

import base64
import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.checks import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import make_document_rows, read_rows, write_documents
from wagepanel.llm import queries
from wagepanel.llm.secret_rules import GENERIC_RULES, is_base58check, is_bech32
from wagepanel.llm.secret_scan import Scanner, find_secrets, redact_secrets
from wagepanel.storage import read_table

KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *"token ToKen toKen ſecret secretoken passwd API_KEY apikey AKIA akia".split(),
    *"= : \" ' abc 0123456789abcdef ABCDEF012345 😀 é".split(),
    " ",
    "\n",
]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(KINDS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def with_checksum(prefix, body="Made0Up0For0The0Test0000000000"):
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    crc = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(alphabet[crc // 62**power % 62] for power in range(5, -1, -1))
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_anchored_scan_matches_full_regex_search(text):
    assert Scanner(GENERIC_RULES).spans(text) == reference_secret_spans(text)


def test_rejected_match_suppresses_overlapping_match():
    text = "token=token =12345678"
    assert Scanner().spans(text) == reference_secret_spans(text) == []


def test_secret_scan_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text, _ in read_rows(corpus):
        spans = reference_secret_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(collect_rows(queries.secret_scan(spark, corpus)), expected)


@pytest.mark.parametrize("kind, prefix", [("github", "ghp_"), ("npm", "npm_")])
def test_token_detection_requires_valid_checksum(kind, prefix):
    token = with_checksum(prefix)
    assert Scanner().spans(f"😀 {token}.") == [(kind, 2, 42)]
    assert Scanner().spans(token.replace("Test", "Best")) == []


@pytest.mark.parametrize(
    "holds, valid",
    [(is_bech32, "A12UEL5L"), (is_base58check, "3J98t1WpEZ73CNmQviecrnyiWrnqRhWNLy")],
)
def test_validates_checksums_of_published_examples(holds, valid):
    assert holds(re.match(".*", valid))
    assert not holds(re.match(".*", valid[:-1] + "2"))


def test_detects_only_well_formed_jwts_and_private_keys():
    json_headers = b'{"alg":"HS256"}', b'{"a":123}'
    valid_header, invalid_header = (
        base64.urlsafe_b64encode(header).decode() for header in json_headers
    )
    jwt_suffix = ".e30." + "madeUpSignature0"
    key = (
        "-----BEGIN EC PRIVATE KEY-----\n"
        + "TWFkZSB1cA\n" * 6
        + "-----END EC PRIVATE KEY-----"
    )
    text = f"{valid_header}{jwt_suffix} {invalid_header}{jwt_suffix} {key} -----BEGIN PRIVATE KEY-----"
    assert [span.kind for span in Scanner().spans(text)] == ["jwt", "private_key"]


def test_redaction_removes_only_secrets(spark, tmp_path):
    texts = [
        None,
        "",
        "clean é",
        f'é token = "{"ab12" * 10}" and {with_checksum("ghs_")} end',
    ]
    docs = read_table(
        spark, write_documents(tmp_path, make_document_rows(texts) * 2), "documents"
    )
    redacted = redact_secrets(docs)
    expected = [*texts[:3], 'é [REDACTED]" and [REDACTED] end']
    assert_same_rows(
        collect_rows(redacted.select("doc_id", "text")), [*enumerate(expected)] * 2
    )
    assert_same_rows(
        collect_rows(redacted.drop("text")), collect_rows(docs.drop("text"))
    )
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()


def test_scan_runs_in_one_pass_without_a_shuffle(spark, sample_corpus):
    plan = get_executed_plan(
        queries.secret_scan(spark, sample_corpus).filter("n_hex > 0")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
