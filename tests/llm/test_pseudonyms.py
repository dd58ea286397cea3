"""Tests for format-preserving pseudonymisation. All PII here is synthetic."""

import re
from collections import Counter
from datetime import datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from panewise.llm import pseudonyms, queries
from panewise.llm.feistel import FeistelCipher
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_sample_rows

TEST_KEY = b"a key made up for the tests"
VALID_PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "ssn",
    "198.51.100.7": "ipv4",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "Jo.Doé7@mail.example.com": "email",
}
INVALID_PII_TEXT = "4111111111111112 1983-02-29 256.1.1.1 1.2.3.4.5 666-45-6789 DE00370400440532013000 v2.0"


def replace(spark, texts, key=TEST_KEY):
    result_df = pseudonyms.pseudonymise_documents(
        make_documents_df(spark, enumerate(texts)), key
    )
    return sorted(result_df.collect())


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(text):
    digits = re.sub(r"\D", "", text)[::-1]
    return (
        sum(map(int, digits[::2] + "".join(str(2 * int(d)) for d in digits[1::2]))) % 10
        == 0
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 156, 1000])
def test_cipher_is_an_invertible_permutation(size):
    permuted = [
        FeistelCipher(TEST_KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(TEST_KEY, inverse=True).permute(i, size, "t") for i in permuted
    ] == list(range(size))


def test_pseudonyms_are_valid_and_preserve_format(spark):
    replacements = {}
    for (value, pii_type), row in zip(
        VALID_PII_VALUES.items(),
        replace(spark, [f"é {v}, x" for v in VALID_PII_VALUES]),
    ):
        replacements[value] = row.text[2:-3]
        assert row.replaced == [(pii_type, 2, 2 + len(value))]
        assert replacements[value] != value and shape(row.text) == shape(
            f"é {value}, x"
        )
    assert all(
        passes_luhn(replacements[value])
        for value, pii_type in VALID_PII_VALUES.items()
        if pii_type == "card"
    )
    iban = replacements["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(replacements["198.51.100.7"])

    assert (
        replacements["4111 1111 1111 1111"].replace(" ", "")
        == replacements["4111111111111111"]
    )
    assert replacements["+1 (212) 555-0142"][-8:] == replacements["212-555-0142"][-8:]
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(replacements[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonyms_are_deterministic_per_key_and_differ_across_keys(spark):
    texts = [f"{'word ' * i}4111111111111111" for i in range(30)]
    replacements = {row.text[-16:] for row in replace(spark, texts)}
    assert (
        len(replacements) == 1
        and replace(spark, texts, b"other")[0].text not in replacements
    )


def test_detects_card_preceded_by_another_number(spark):
    [row] = replace(spark, ["since 2019 4111 1111 1111 1111"])
    assert row.replaced == [("card", 11, 30)]


def test_pseudonymisation_is_reversible_with_key(spark):
    docs_df = make_documents_df(
        spark, [(1, " and ".join(VALID_PII_VALUES)), *EDGE_CASE_ROWS]
    )
    pseudonymised = pseudonyms.pseudonymise(F.col("text"), TEST_KEY)["text"]
    restored = pseudonyms.pseudonymise(pseudonymised, TEST_KEY, restore=True)["text"]
    assert all(
        before == after for before, after in docs_df.select("text", restored).collect()
    )


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    rows = [
        (1, INVALID_PII_TEXT),
        (2, "9" * 20_000),
        (3, "a" * 20_000 + "@"),
        *EDGE_CASE_ROWS,
    ]
    results = pseudonyms.pseudonymise_documents(
        make_documents_df(spark, rows), TEST_KEY
    ).collect()
    assert Counter(row[:3] for row in results) == Counter((*row, 0) for row in rows)
    assert replace(spark, []) == []


def test_replaces_all_pii_in_sample_data(spark, samples):
    texts = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"))
    pii_pattern = (
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+\b|\b[2-6]\d{15}\b"
    )
    for row in queries.pseudonymised_texts(spark, str(samples / "sf0.01")).collect():
        pii_values = re.findall(pii_pattern, texts[row.doc_id], re.I)
        pii_values = [
            value for value in pii_values if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == texts[row.doc_id]
