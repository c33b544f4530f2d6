"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with digit-wise addition and a SHA-256 round function. See
Bellare, Rogaway and Spies, "The FFX mode of operation for format-preserving encryption", 2010.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from ratecraft.llm.columns import let

N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    key: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply a format-preserving bijection to an array of `digits`, each less than its radix.

        The digits at even indices form one Feistel half and those at odd indices the other.
        """
        rounds = sequence(lit(1), lit(N_ROUNDS))
        return let(
            radices,
            lambda radices: aggregate(
                reverse(rounds) if self.inverse else rounds,
                digits.cast("array<bigint>"),
                lambda state, round_number: self._step(state, round_number, radices),
            ),
        )

    def _step(self, digits: Column, round_number: Column, radices: Column) -> Column:
        """Apply one Feistel round, shifting one half by a keyed hash of the other."""

        def shift_half(seed: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                keystream = substring(sha2(concat_ws(" ", seed, index), 256), 1, 15)
                shift = conv(keystream, 16, 10).cast("bigint")
                shifted = pmod(
                    digit - shift if self.inverse else digit + shift, radices[index]
                )
                return when(index % 2 == round_number % 2, shifted).otherwise(digit)

            return transform(digits, shift_digit)

        other_half = F.filter(digits, lambda _, index: index % 2 != round_number % 2)
        hash_inputs = (values.cast("array<string>") for values in (radices, other_half))
        return let(
            sha2(concat_ws(" ", lit(self.key), round_number, *hash_inputs), 256),
            shift_half,
        )
