"""Test the multi-pattern automaton against Python's ``re``. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panewise.llm import automata, queries, secret_scan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = ["ab+c?", "(a|bc){2,3}", "c[^a]*a", "(?i)B.{3}", "b{4,}"]
START_FINDER = automata.compile_start_finder(PATTERNS)


def reference_spans(text, extra_rules=()):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    for rule in extra_rules:
        matches = re.finditer(rule.pattern, text, re.A)
        matches_by_kind[rule.kind] = [
            m for m in matches if re.fullmatch(rule.confirm or ".*", m[0])
        ]
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join("{}:{}:{}".format(*span) for span in spans)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.sampled_from([1, 1, 2, 300])), max_size=30
    )
)
def test_reverse_scan_finds_all_match_starts(runs):
    text = "".join(char * count for char, count in runs)
    start_masks = START_FINDER.scan(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    for bit, pattern in enumerate(map(re.compile, PATTERNS)):
        expected = [i for i in range(len(text)) if pattern.match(text, i)]
        assert np.flatnonzero(start_masks >> bit & 1).tolist() == expected


def test_automata_are_minimal():
    assert len(automata.compile_matcher("(a|b)*abb").steps) == 5
    assert len(automata.compile_matcher("a+|aa+|a(a|a)*").steps) == 3


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "^a", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        automata.compile_matcher(pattern)


def test_concatenated_fragments_and_edge_cases_match_reference(spark):
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "ApiKey",
            "ſecret",
            "=",
            ":",
            " ",
            '"',
            "'",
            "é",
            "😀",
        ),
        *(
            "AKIA",
            "X" * 15,
            "9",
            "abcdef" * 2,
            "-",
            "\n",
            " " * 600,
            "ghp_" + "z" * 36,
            "Bearer ",
        ),
        *(
            "://me:pä@",
            "-----BEGIN RSA PRIVATE KEY-----",
            "eyJa.eyJb.",
            "xoxb-",
            "AIza" + "q" * 35,
        ),
        "0A1B" * 6,
    ]
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "token=token = abcdefgh"),
        (-2, "token="),
        (-3, "abcdefgh"),
    ]
    actual = secret_scan.scan_secrets(make_documents_df(spark, rows)).collect()
    expected = [
        (i, tuple(reference_spans(text or "", secret_scan.FORMAT_RULES)))
        for i, text in rows
    ]
    assert Counter((i, tuple(spans)) for i, spans in actual) == Counter(expected)
    assert secret_scan.scan_secrets(make_documents_df(spark, [])).collect() == []


def test_sample_findings_match_reference(spark, samples):
    texts = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"))
    findings = queries.secret_findings(spark, str(samples / "sf0.01")).collect()
    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for row in findings:
        base_spans = reference_spans(texts[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in base_spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        )
        assert row.spans == format_spans(
            reference_spans(texts[row.doc_id], secret_scan.FORMAT_RULES)
        )
