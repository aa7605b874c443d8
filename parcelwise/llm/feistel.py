"""A keyed permutation of the integers below any bound: a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002. The round function is keyed BLAKE2b.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from math import isqrt

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A permutation of `range(size)` determined by a `key` of up to 64 bytes and a `tweak`."""

    key: bytes
    tweak: str
    size: int

    def apply(self, value: int, inverse: bool = False) -> int:
        modulus = isqrt(self.size - 1) + 1
        while True:
            left, right = divmod(value, modulus)
            if inverse:
                for round_index in reversed(range(FEISTEL_ROUNDS)):
                    left, right = (
                        right - self._scramble(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + self._scramble(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < self.size:
                return value

    def shift(self, value: int, offset: int) -> int:
        """Return the value `offset` positions later in the permuted order. An offset of 1 has no fixed points."""
        return self.apply((self.apply(value) + offset) % self.size, inverse=True)

    def _scramble(self, round_index: int, half: int) -> int:
        message = f"{self.size}:{round_index}:{half}:{self.tweak}".encode()
        return int.from_bytes(blake2b(message, key=self.key).digest(), "big")
