"""Detect credentials in text, with all rules compiled into one deterministic automaton (DFA).

A single reverse scan over the bytes marks every position where a match of any rule starts. Each
rule's own DFA then runs forward from only those few positions to find where the match ends.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from panewise.llm import arrays
from panewise.llm.automata import SEPARATOR, compile_matcher, compile_start_finder
from panewise.llm.frames import make_text_udf


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as non-overlapping leftmost-longest ``pattern`` matches.

    If ``confirm`` is set, a match is reported only when it also fully matches that pattern. A
    rejected match is dropped but still consumes its input.
    """

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Password assignments, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN + "[a-z0-9+/_.=-]+",
        _ASSIGNMENT_PATTERN + "[a-z0-9+/_.=-]{6,}",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Published formats of other common credentials. Lengths are checked in ``confirm``, because counted
# repetitions in several patterns would multiply the number of states in the combined DFA.
FORMAT_RULES = (
    SecretRule("upper_hex", "[0-9A-F]{8,}", ".{32,}"),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY( BLOCK)?-----"),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", ".{40,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]+=*", ".{27,}"),
    SecretRule("url_password", r"://[\w.%-]+:[^\s:/@]+@"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]+", ".{40,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{20,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", ".{28,}"),
    SecretRule("google", r"AIza[\w-]+", ".{39}"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` found by ``find_secret_spans`` for each row.

    Rows are processed independently, so null and duplicate ids pass through. Other columns are
    ignored.
    """
    return docs.select("doc_id", find_secret_spans("text", rules).alias("secrets"))


def find_secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = ALL_RULES
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret, sorted by start, then rule order.

    Offsets are in code points, and ``end`` is exclusive. Secrets of different kinds may overlap.
    Null or empty text yields an empty array.
    """
    spans_schema = "array<struct<kind: string, start: long, end: long>>"
    return make_text_udf(_SecretScanner(rules).spans, spans_schema)(text)


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.kinds = [rule.kind for rule in rules]
        self.start_finder = compile_start_finder([rule.pattern for rule in rules])
        self.matchers = [compile_matcher(rule.pattern) for rule in rules]
        self.confirmers = [
            rule.confirm and compile_matcher(rule.confirm) for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        start, rule_idx, end = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        row_idx = np.searchsorted(offsets, start, "right") - 1
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        start, end, row_start = (
            pos - np.searchsorted(continuation_positions, pos)
            for pos in (start, end, offsets[row_idx])
        )
        kind = pa.array(self.kinds, pa.string()).take(rule_idx)
        secret_spans = arrays.to_struct_array(
            kind=kind, start=start - row_start, end=end - row_start
        )
        return arrays.to_list_array(secret_spans, row_idx, len(texts))

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        rule_masks = self.start_finder.scan(data[::-1])[::-1]
        candidates = np.flatnonzero(rule_masks)
        raw_bytes = data.tobytes()
        for rule_idx, (matcher, confirmer) in enumerate(
            zip(self.matchers, self.confirmers)
        ):
            starts = candidates[rule_masks[candidates] >> rule_idx & 1 == 1]
            cursor = 0
            while cursor < len(starts):
                start = int(starts[cursor])
                end = matcher.longest_match(raw_bytes, start)
                if (
                    not confirmer
                    or confirmer.longest_match(raw_bytes[start:end]) == end - start
                ):
                    yield start, rule_idx, end
                cursor = np.searchsorted(starts, end)
