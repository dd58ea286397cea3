"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

A value is replaced only if it passes validation: the Luhn check for a card number, the check
digits for an IBAN, the calendar for a date, and so on. Its pseudonym is another valid value of the
same kind, length and punctuation. For a given key the mapping is deterministic and one-to-one
across all documents, so records stay joinable without a lookup table. The same key reverses the
replacement. As with any permutation, a value may occasionally map to itself.
"""

import re
import string
from collections.abc import Callable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm.feistel import FeistelCipher
from panewise.llm.frames import make_text_udf

DIGITS = string.digits
# Dates are permuted within these two centuries; dates outside them are not treated as PII.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the new ``text``, ``n_replaced`` and the ``replaced`` spans for each row.

    Rows are processed independently, so null and duplicate ids pass through. Other columns are
    ignored.
    """
    result_df = docs.select("doc_id", pseudonymise(F.col("text"), key).alias("result"))
    return result_df.select(
        "doc_id",
        "result.text",
        F.size("result.replaced").alias("n_replaced"),
        "result.replaced",
    )


def pseudonymise(text: Column, key: bytes, restore: bool = False) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``replaced`` spans (kind, start, end).

    Offsets are in code points and apply to both the input and the output. Null text stays null,
    and text with no valid PII is unchanged. With ``restore``, pseudonyms are mapped back to the
    original values. Invalid UTF-8 bytes become the Unicode replacement character.
    """
    pseudonymise_udf = make_text_udf(
        partial(_pseudonymise_batch, cipher=FeistelCipher(key, inverse=restore)),
        f"struct<text: string, replaced: {_SPANS_SCHEMA}>",
    )
    return pseudonymise_udf(F.make_valid_utf8(text))


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_alphanumerics(value, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, preserving the country code."""
    country = value[:2]
    account = value[4:].replace(" ", "")
    if _iban_check_digits(country, account) != value[2:4]:
        return None
    account = _permute_text(account, cipher, f"iban {country}")
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, preserving the calling zone (North America if absent)."""
    digits = _extract_digits(value)
    zone, number = (digits[0], digits[1:]) if value.startswith("+") else ("", digits)
    if not 8 <= len(digits) <= 15:
        return None
    return _replace_alphanumerics(
        value, zone + _permute_text(number, cipher, f"phone {zone or 1}")
    )


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(
        part not in valid_range for part, valid_range in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_symbols(parts, _SSN_PART_RANGES, "ssn")
    )


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the digit count of each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in valid_range for octet, valid_range in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ipv4")))


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date, inferring the field order from its separator.

    Supported formats are 2001-12-31, 31.12.2001 and 12/31/2001. An unambiguously day-first date
    such as 31/12/2001 always maps to another unambiguously day-first date.
    """
    order = (
        "ymd"
        if "-" in value
        else "mdy" if "/" in value and int(value[:2]) <= 12 else "dmy"
    )
    parts = dict(zip(order, map(int, re.split("[-./]", value))))
    try:
        day = date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if day.toordinal() not in _DATE_ORDINALS:
        return None
    while True:
        day = date.fromordinal(
            *cipher.permute_symbols([day.toordinal()], [_DATE_ORDINALS], "date")
        )
        if day.day > 12 or "/" not in value or order == "mdy":
            break
    formatted = {"y": f"{day.year}", "m": f"{day.month:02}", "d": f"{day.day:02}"}
    return _replace_alphanumerics(value, "".join(formatted[part] for part in order))


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the ASCII letters and digits of the local part, preserving case and domain."""
    local_part, domain = value.split("@")
    lowercased = "".join(
        char.lower() if char.isascii() else char for char in local_part
    )
    permuted = _permute_text(lowercased, cipher, f"email {domain.lower()}")
    recased = (
        new.upper() if old.isupper() else new for old, new in zip(local_part, permuted)
    )
    return f"{''.join(recased)}@{domain}"


# Maps each PII kind to its regex and the function that validates and replaces a match.
# Earlier entries take precedence.
PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63}",
        _pseudonymise_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "date": (r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymise_date),
    "ipv4": (r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)", _pseudonymise_ipv4),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _pseudonymise_phone,
    ),
}
_PII_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
_PII_REGEX = re.compile(rf"(?<![^\W_])(?:{_PII_ALTERNATION})(?:(?![^\W_])|(?=T\d\d:))")
# Prefilter: every PII value has a digit or "@" at most _CLUE_REACH characters from its start.
_CLUE, _CLUE_REACH = re.compile(r"[0-9@]"), 64


def _pseudonymise_batch(texts: pa.Array, cipher: FeistelCipher) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    results = [
        _pseudonymise_text(text, cipher) if text else (text, [])
        for text in texts.to_pylist()
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "replaced": pa.list_(span_type)})
    )


def _pseudonymise_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the replaced spans.

    The full regex is tried only at positions leading up to a prefilter hit. A match that fails
    validation does not mask a valid value inside it.
    """
    parts, spans, copy_pos, scan_pos = [], [], 0, 0
    while hit := _CLUE.search(text, scan_pos):
        starts, scan_pos = (
            range(max(scan_pos, hit.start() - _CLUE_REACH), hit.end()),
            hit.end(),
        )
        for match in filter(None, (_PII_REGEX.match(text, start) for start in starts)):
            kind, value = match.lastgroup, match.group()
            if (kind == "email" or value.isascii()) and (
                pseudonym := PII_FORMATS[kind][1](value, cipher)
            ):
                parts += [text[copy_pos : match.start()], pseudonym]
                spans.append((kind, *match.span()))
                copy_pos = scan_pos = match.end()
                break
    return "".join([*parts, text[copy_pos:]]), spans


def _permute_text(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute digits and ASCII letters, preserving their class and case and all other characters."""
    charsets = (DIGITS, string.ascii_lowercase, string.ascii_uppercase)
    alphabets = [
        next((charset for charset in charsets if char in charset), char)
        for char in text
    ]
    return "".join(cipher.permute_symbols(text, alphabets, tweak))


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_alphanumerics(value: str, replacements: str) -> str:
    """Replace the letters and digits of ``value`` with ``replacements``, in order."""
    replacement_iter = iter(replacements)
    return "".join(next(replacement_iter) if char.isalnum() else char for char in value)


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
