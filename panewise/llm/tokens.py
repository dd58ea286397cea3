"""Tokenize text with a byte-level BPE vocabulary in tiktoken's rank format."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import BLOCK_BYTES

# Pre-tokenization regex that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lead bytes of UTF-8 characters that may be whitespace.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Longer words and whitespace runs are encoded in chunks to avoid a stack overflow in tiktoken.
MAX_WORD_LENGTH = 2**16


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by its merge ranks. The id after the last rank is end-of-text."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a rank file. The file only needs to exist on the driver."""
        with open(path, "rb") as lines:
            pairs = map(bytes.split, lines)
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    @property
    def end_of_text(self) -> int:
        """The token id appended to every text."""
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        """The storage dtype of token ids: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding for the vocabulary, with no special tokens."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids plus the end-of-text id, packed as binary of ``id_type``.

        Null is treated as empty, and invalid UTF-8 bytes as the replacement character.
        """

        @F.arrow_udf("binary")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _WordEncoder(self)
            for texts in batches:
                chunks = arrays.text_slices(texts, 4 * BLOCK_BYTES)
                yield pa.concat_arrays(
                    [encoder.encode(texts[chunk]) for chunk in chunks]
                )

        return encode_batches(F.make_valid_utf8(text))


class _WordEncoder:
    """Encodes each distinct word once per block. Relies on the regex splitting before each word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.encoding = tokenizer.encoding()
        self.id_type = tokenizer.id_type
        self.end = np.array(tokenizer.end_of_text, self.id_type).tobytes()
        self.token_bytes = np.zeros(tokenizer.end_of_text, np.int64)
        self.token_bytes[list(tokenizer.ranks.values())] = list(
            map(len, tokenizer.ranks)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(texts)
        is_boundary = _spaces_before_words(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.from_bytes(data, word_offsets).dictionary_encode()
        encoded = pa.concat_arrays(
            [self._encode_words(words.dictionary), pa.array([self.end])]
        )
        text_bounds = np.searchsorted(word_offsets, offsets)
        indices = np.insert(
            words.indices.to_numpy(), text_bounds[1:], len(words.dictionary)
        )
        ids, id_offsets = arrays.to_byte_buffer(encoded.take(indices))
        return arrays.from_bytes(
            ids, id_offsets[text_bounds + np.arange(len(text_bounds))]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching space-prefixed ones since they cannot merge with a neighbour."""
        data, offsets = arrays.to_byte_buffer(words)
        sizes = np.diff(offsets)
        batchable = (
            _spaces_before_words(data)[offsets[:-1]]
            & (sizes > 1)
            & (sizes <= MAX_WORD_LENGTH)
        )
        unbatched = pa.array(
            map(self._encode_alone, words.filter(~batchable).to_pylist()), pa.binary()
        )
        encoded = pa.concat_arrays(
            [unbatched, self._encode_together(words.filter(batchable))]
        )
        return encoded.take(
            np.where(
                batchable, len(unbatched) + batchable.cumsum(), (~batchable).cumsum()
            )
            - 1
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(words)
        ids = np.array(
            self.encoding.encode_ordinary(data.tobytes().decode()), self.id_type
        )
        token_offsets = np.searchsorted(
            arrays.sizes_to_offsets(self.token_bytes[ids]), offsets
        )
        return arrays.from_bytes(
            ids.view(np.uint8), token_offsets * self.id_type.itemsize
        )

    def _encode_alone(self, word: bytes) -> bytes:
        text, ids = word.decode(), []
        for start in range(0, len(text), MAX_WORD_LENGTH):
            ids += self.encoding.encode_ordinary(text[start : start + MAX_WORD_LENGTH])
        return np.array(ids, self.id_type).tobytes()


def _spaces_before_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, with an extra slot for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & ~_WHITESPACE_LEAD_BYTE_MASK[data[1:]]
    return mask
