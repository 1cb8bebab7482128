"""Generate fuzzy join keys for 64-bit fingerprints using the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, so decoding acts as
an error-tolerant hash. Two words that differ in one bit may still decode to different codewords, but
each can then reach the other's codeword with one bit flip, and both use the smaller one as a key.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then
either every segment has at most one error, or one segment has none and another has at most one.
Each case has its own key family, so there are no false negatives. Each fingerprint produces
about 50 keys of 33 to 36 bits, which keeps buckets small for up to tens of billions of fingerprints.
"""

from __future__ import annotations

import json
from functools import cache, reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    explode,
    flatten,
    from_json,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

MAX_ERRORS = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. The twelve high bits of a codeword are its index.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def with_fuzzy_keys(df: DataFrame, fingerprint_col: str) -> DataFrame:
    """Explode each row into one row per fuzzy ``key`` of its fingerprint."""
    segments = [
        shiftrightunsigned(fingerprint_col, offset).bitwiseAND(2**width - 1)
        for offset, width in _SEGMENTS
    ]
    decoded = df.withColumn("indices", array(*map(_codeword_indices, segments)))
    indices_by_segment = [col("indices")[i] for i in range(len(segments))]

    families = [reduce(_extend_keys, indices_by_segment, array(lit(0).cast("long")))]
    for family, (exact, fuzzy) in enumerate(
        permutations(range(len(segments)), 2), start=1
    ):
        families.append(
            _extend_keys(
                array(segments[exact] + (family << 2 * _INDEX_BITS)),
                indices_by_segment[fuzzy],
            )
        )
    return decoded.withColumn("key", explode(concat(*families))).drop("indices")


def _extend_keys(keys: Column, indices: Column) -> Column:
    """Return the Cartesian product of keys and codeword indices, packing each index into the low bits."""
    return flatten(
        transform(
            keys,
            lambda key: transform(
                indices, lambda index: shiftleft(key, _INDEX_BITS) + index
            ),
        )
    )


def _codeword_indices(word: Column) -> Column:
    """Return the index of the nearest codeword, plus any smaller indices reachable by flipping one bit of ``word``."""
    syndrome = lit(0)
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit
            for bit in range(_WORD_BITS)
            if _syndrome(1 << bit) >> check_bit & 1
        )
        syndrome += shiftleft(
            bit_count(word.bitwiseAND(parity_mask)).bitwiseAND(1), check_bit
        )
    corrections = from_json(lit(json.dumps(_index_corrections())), "array<array<int>>")[
        syndrome
    ]
    indices = transform(
        corrections, lambda mask: shiftright(word, _CHECK_BITS).bitwiseXOR(mask)
    )
    # Wrap in a single-element array so the word is decoded once rather than once per element.
    return transform(
        array(indices),
        lambda candidates: F.filter(candidates, lambda index: index <= candidates[0]),
    )[0]


@cache
def _index_corrections() -> list[list[int]]:
    """Map each syndrome to index XOR masks: first for a word's nearest codeword, then for those of its one-bit neighbours."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = (
        sum(bits)
        for weight in range(MAX_ERRORS + 1)
        for bits in combinations(bit_masks, weight)
    )
    error_by_syndrome = {_syndrome(error): error for error in errors}
    mask_syndromes = [(mask, _syndrome(mask)) for mask in [0, *bit_masks]]
    return [
        list(
            dict.fromkeys(
                (mask ^ error_by_syndrome[syndrome ^ delta]) >> _CHECK_BITS
                for mask, delta in mask_syndromes
            )
        )
        for syndrome in range(2**_CHECK_BITS)
    ]


def _syndrome(word: int) -> int:
    while word.bit_length() > _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word
