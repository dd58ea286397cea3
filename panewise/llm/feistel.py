"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking."""

import hashlib
from collections.abc import Sequence
from math import prod

ROUNDS = 10


class FeistelCipher:
    """A keyed permutation for each domain size and tweak. Set ``inverse`` to decrypt.

    The network uses the smallest bit width that covers the domain, and is reapplied until the
    result falls inside it (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._rounds = range(ROUNDS)[::-1] if inverse else range(ROUNDS)

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Return the permuted ``value``, in the range 0 to ``domain_size - 1``."""
        if not 0 <= value < domain_size:
            raise ValueError("the value lies outside the domain")
        n_bits = max(2, (domain_size - 1).bit_length())
        widths = (n_bits - n_bits // 2, n_bits // 2)
        n_bytes = (widths[0] + 7) // 8
        prefix = self._key + f"{tweak}:{domain_size:x}:".encode()
        while True:
            halves = list(divmod(value, 2 ** widths[1]))
            for round_idx in self._rounds:
                side = round_idx % 2
                round_input = (
                    prefix + bytes([round_idx]) + halves[1 - side].to_bytes(n_bytes)
                )
                round_output = int.from_bytes(
                    hashlib.shake_256(round_input).digest(n_bytes)
                )
                halves[side] ^= round_output % 2 ** widths[side]
            value = halves[0] << widths[1] | halves[1]
            if value < domain_size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix integer, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
