"""A keyed permutation of mixed-radix numbers, as a column expression."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    when,
)

from feltwork.llm.columns import let


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network whose halves are the symbols at even and at odd indices.

    Each round shifts every symbol of one half, modulo its own radix, by a keyed SHA-256 of the other half. The output
    therefore always has the same format as the input, and no cycle walking is needed. With ``inverse`` the rounds run
    in reverse to decrypt.

    Query plans and event logs expose a digest that is equivalent to the key, so treat them as secrets too.
    """

    key: str = field(repr=False)
    inverse: bool = False
    rounds: int = 10

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the key must not be empty")

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt ``symbols``, keeping each below its radix. Each ``tweak`` has its own permutation."""
        key_digest = lit(hashlib.sha256(self.key.encode()).hexdigest())
        round_numbers = sorted(range(self.rounds), reverse=self.inverse)

        def run_rounds(params: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, index: (index + round_num) % 2 == 1
                ).cast("string")
                message = concat_ws(
                    "|", key_digest, params.tweak, round_num, fixed_half
                )
                # The seed is hashed once per symbol, so pre-hash long messages to keep the cost linear.
                seed = let(
                    message,
                    lambda text: when(
                        octet_length(text) > 1024, sha2(text, 256)
                    ).otherwise(text),
                )
                return let(
                    seed, lambda bound_seed: shift_half(state, round_num, bound_seed)
                )

            def shift_half(state: Column, round_num: Column, seed: Column) -> Column:
                def shift_symbol(symbol: Column, index: Column) -> Column:
                    offset = conv(
                        sha2(concat_ws("|", seed, index), 256).substr(1, 15), 16, 10
                    ).cast("long")
                    shifted = pmod(
                        symbol - offset if self.inverse else symbol + offset,
                        params.radices[index],
                    )
                    return when((index + round_num) % 2 == 0, shifted).otherwise(symbol)

                return transform(state, shift_symbol)

            return aggregate(
                lit(round_numbers), symbols.cast("array<long>"), apply_round
            )

        return let(struct(radices.alias("radices"), tweak.alias("tweak")), run_rounds)
