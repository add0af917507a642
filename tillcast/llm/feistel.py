"""A keyed permutation of an integer range of any size (Black and Rogaway, "Ciphers with arbitrary finite domains")."""

import hashlib
import math
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A permutation of `range(size)` keyed by secret, size and tweak. Set `backwards` to apply the inverse."""

    secret: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Apply the Feistel network over the smallest square domain covering `range(size)`, cycle-walking into range."""
        if not 0 <= value < size:
            raise ValueError("the number lies outside the range to permute")
        modulus = math.isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 1
        key_parts = self.secret, f"{size}/{tweak}".encode()
        keyed_hash = hashlib.shake_256(
            b"".join(hashlib.sha256(part).digest() for part in key_parts)
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_index]) + half.to_bytes(n_bytes))
            return int.from_bytes(state.digest(n_bytes + 8))

        while True:
            left, right = divmod(value, modulus)
            if self.backwards:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < size:
                return value

    def permute_digits(
        self, digits: list[int], radices: list[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number and return the digits of the result."""
        value = 0
        for digit, radix in zip(digits, radices, strict=True):
            value = value * radix + digit
        value = self.permute(value, math.prod(radices), tweak)
        permuted = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            permuted.append(digit)
        return permuted[::-1]
