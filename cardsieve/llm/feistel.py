"""A keyed permutation of mixed-radix digit sequences, implemented as a column expression."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.expressions import let

N_PASSES = 10


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Map ``digits`` to a sequence with the same radices, bijectively for a given key and tweak.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round
    adds a keyed SHA-256 of one half to the other. ``inverse`` undoes the rounds in reverse order.
    """
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    first, last, sign = (N_PASSES - 1, 0, -1) if inverse else (0, N_PASSES - 1, 1)

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_index) % 2 == 1

        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            hash_hex = F.substring(F.sha2(F.concat_ws("|", digest, index), 256), 1, 15)
            shifted = F.pmod(
                digit + sign * F.conv(hash_hex, 16, 10).cast("bigint"), radices[index]
            )
            return F.when(is_fixed(index), digit).otherwise(shifted.cast("int"))

        half = F.filter(state, lambda _, index: is_fixed(index)).cast("array<string>")
        digest = F.sha2(
            F.concat_ws("|", secret, tweak, F.size(state), round_index, half), 256
        )
        return let(
            digest,
            lambda value: F.transform(state, lambda d, i: shift_digit(value, d, i)),
        )

    rounds = F.sequence(F.lit(first), F.lit(last))
    return F.aggregate(rounds, digits.cast("array<int>"), apply_round)
