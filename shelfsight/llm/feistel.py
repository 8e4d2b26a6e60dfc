"""Keyed permutations over integer ranges of arbitrary size.

Implements Black and Rogaway's generalized Feistel network with cycle walking ("Ciphers with
arbitrary finite domains", CT-RSA 2002), using keyed BLAKE2b as the round function.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_N_ROUNDS = 12


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of a finite domain, or its inverse if ``inverse`` is set.

    The network defines a secret ordering of the domain, and each value maps to its successor.
    Unlike the raw network output, this has no fixed points in any domain of two or more values.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not 16 <= len(self.key) <= 64:
            raise ValueError("the key must have 16 to 64 bytes")

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute within ``range(size)``. Each ``tweak`` gives an independent permutation."""
        rank = self._walk(value, size, tweak, backwards=False) + (
            -1 if self.inverse else 1
        )
        return self._walk(rank % size, size, tweak, backwards=True)

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute symbols as one mixed-radix integer, keeping each within its own alphabet."""
        number = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(value)
        number = self.number(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, backwards: bool) -> int:
        """Cycle-walk over the smallest enclosing square domain until the value is below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        base_hasher = hashlib.blake2b(f"{tweak}:{size:x}:".encode(), key=self.key)
        rounds = range(_N_ROUNDS)[:: -1 if backwards else 1]
        while True:
            halves = list(divmod(value, modulus))
            for i in rounds:
                hasher = base_hasher.copy()
                hasher.update(b"%d:%x" % (i, halves[1 - i % 2]))
                offset = int.from_bytes(hasher.digest())
                halves[i % 2] = (
                    halves[i % 2] + (-offset if backwards else offset)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value
