"""Tests for secret scanning and the trigram index that prefilters candidate documents."""

import hashlib
import re

import pytest
from hypothesis import settings

from marketvane.llm import jobs
from marketvane.llm.trigrams import (
    find_candidate_blocks,
    extract_required_trigrams,
    build_trigram_index,
)
from tests.llm.support import create_documents_df, to_multiset, generate_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# All credentials are fake test data.
SAMPLE_TEXTS = [
    None,
    "",
    "😀é PassWord = 'madeup-value' and API_KEY:short",
    "token=secret: swallowed-by-the-short-match",
    f"secret={'0f' * 16} apikey=\"AKIA{'X' * 12}\" AKIA{'X' * 11} {'a' * 31}",
    "to\u212aen=kelvin-sign-is-no-k",
    f"ghp_{'Z' * 36}\n-----BEGIN RSA PRIVATE KEY-----",
    "passwd:abcdefgh " * 5000 + generate_text(1, 30_000),
]


def brute_force_scan(text, rules):
    findings = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(findings))


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # The credentials are fake test data.
    text = f"😀 token = '{'0f' * 16}' password=1234567"
    create_documents_df(spark, [(1, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:43,hex:11:43"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert jobs.secret_findings(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, spans)
    ]


@pytest.mark.parametrize(
    "pattern, alternatives",
    [
        ("Token|secret", ["tok ken", "sec ret"]),
        (r"ab[cd]e\d+(xyz)+", ["abc bce xyz", "abd bde xyz"]),
        ("abc(def)?", ["abc"]),
        ("abc|d", [""]),
        ("(abc)*[0-9a-f]{32}", [""]),
        ("a[^b]c", [""]),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, alternatives):
    assert extract_required_trigrams(pattern) == {
        frozenset(alternative.split()) for alternative in alternatives
    }


def test_only_documents_with_all_trigrams_are_candidates(spark):
    docs_df = create_documents_df(
        spark, [(0, "a TOKEN"), (1, "tok only"), (2, "ken and tok"), (64, "nothing")]
    )
    blocks_df = find_candidate_blocks(
        build_trigram_index(docs_df), {"found": extract_required_trigrams("token")}
    )
    assert to_multiset(blocks_df) == to_multiset([(0, 0b101)])
