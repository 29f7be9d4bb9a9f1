"""Keyed integer permutations for format-preserving pseudonymisation (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence

FEISTEL_ROUNDS = 10


class KeyedPermutation:
    """A permutation of the integers in [0, `size`), implemented as a balanced Feistel network with cycle walking.

    Each `tweak` gives an independent permutation under the same key. Sizes of up to 1,024 bits are supported.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._bits = max(1, math.ceil((size - 1).bit_length() / 2))
        self._mask = (1 << self._bits) - 1
        self._keyed = hashlib.blake2b(
            f"{size}:{tweak}:".encode(), key=hashlib.sha256(key).digest()
        )

    def _scramble(self, round_index: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_index, half_block))
        return int.from_bytes(hasher.digest()) & self._mask

    def _walk(self, value: int, rounds: range) -> int:
        while True:
            left = value >> self._bits
            right = value & self._mask
            for round_index in rounds:
                left, right = right, left ^ self._scramble(round_index, right)
            value = right << self._bits | left
            if value < self.size:
                return value

    def forward(self, value: int) -> int:
        """Apply the permutation to `value`."""
        return self._walk(value, range(FEISTEL_ROUNDS))

    def backward(self, value: int) -> int:
        """Apply the inverse permutation to `value`."""
        return self._walk(value, range(FEISTEL_ROUNDS)[::-1])


class FormatPreservingCipher:
    """Replaces a value with the next valid one in a keyed cyclic ordering of its format, so no value maps to itself.

    Set `direction` to -1 to take the previous value instead, which reverses the replacement.
    """

    def __init__(self, key: bytes, direction: int = 1):
        self._key, self._direction = key, direction

    def replace(
        self,
        tweak: str,
        parts: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable[[list], bool] = bool,
    ) -> list:
        """Permute a valid value given as `parts`, where each part belongs to the corresponding entry of `alphabets`."""
        permutation = KeyedPermutation(self._key, tweak, math.prod(map(len, alphabets)))
        encoded = 0
        for part, alphabet in zip(reversed(parts), reversed(alphabets), strict=True):
            encoded = encoded * len(alphabet) + alphabet.index(part)
        position = permutation.forward(encoded)
        while True:
            position = (position + self._direction) % permutation.size
            encoded = permutation.backward(position)
            candidate = []
            for alphabet in alphabets:
                encoded, index = divmod(encoded, len(alphabet))
                candidate.append(alphabet[index])
            if is_valid(candidate):
                return candidate
