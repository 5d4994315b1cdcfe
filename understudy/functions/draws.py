"""Seeded random values computed deterministically from a row's key.

Each value is derived by hashing the key with a seed and the name of a random *stream*. Streams are
mutually independent. Unlike ``rand()``, results do not depend on partitioning, row order or task retries.
"""

import hashlib
import random
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    floor,
    greatest,
    least,
    left,
    lit,
    log1p,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    signum,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from understudy.functions.columns import collection_literal

LETTERS_PER_HASH = 10
BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]
SHUFFLE_PASSES = 32


def _digest(seed: int, stream: str) -> bytes:
    return hashlib.sha256(f"{seed}/{stream}".encode()).digest()


def create_rng(seed: int, stream: str) -> random.Random:
    """Create a driver-side random number generator for choices made per table rather than per row."""
    return random.Random(_digest(seed, stream))


def random_bits(seed: int, stream: str, *keys: Column) -> Column:
    """Return 64 random bits. The result is collision-free for a single bigint key column."""
    salt = int.from_bytes(_digest(seed, stream)[:8], signed=True)
    return xxhash64(*keys, lit(salt).cast("bigint"))


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return shiftrightunsigned(random_bits(seed, stream, *keys), 11) * 2.0**-53


def uniform_integer(
    low: int, high: int, seed: int, stream: str, *keys: Column
) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    range_size = high - low + 1
    if range_size <= 2**48:
        return pmod(random_bits(seed, stream, *keys), lit(range_size)) + low
    offset = (uniform(seed, stream, *keys) * float(range_size)).cast("decimal(20,0)")
    return least(offset + low, lit(high)).cast("bigint")


def laplace(seed: int, stream: str, *keys: Column) -> Column:
    """Sample from a Laplace distribution with mean 0 and scale 1.

    Privacy noise uses a cryptographic hash: a non-cryptographic hash could be inverted from a single
    released cell, revealing the noise in all other cells.
    """
    message = concat_ws(
        "/", lit(_digest(seed, stream).hex()), *(key.cast("string") for key in keys)
    )
    bits = conv(substring(sha2(message, 256), 1, 13), 16, 10).cast("bigint")
    centred = (bits + 0.5) * 2.0**-51 - 1.0
    return -signum(centred) * log1p(-F.abs(centred))


def random_letters(length: Column, seed: int, stream: str, key: Column) -> Column:
    """Generate a string of ``length`` letters sampled uniformly from a-z, or null if ``length`` is null."""

    def generate_chunk(chunk_index: Column) -> Column:
        value = uniform_integer(
            0, 26**LETTERS_PER_HASH - 1, seed, stream, key, chunk_index
        )
        return lpad(conv(value.cast("string"), 10, 26), LETTERS_PER_HASH, "0")

    length = length.cast("int")
    chunks = transform(
        sequence(lit(0), floor(length / LETTERS_PER_HASH)), generate_chunk
    )
    return translate(
        left(array_join(chunks, ""), length), BASE_26_DIGITS, string.ascii_lowercase
    )


def permute_index(index: Column, size: int, seed: int, stream: str) -> Column:
    """Map ``index`` through a random permutation of 0 .. size-1 without sorting.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs all
    indices around a pivot and uses one random bit per pair to decide whether to swap them.
    """
    rng = create_rng(seed, stream)
    rounds = [
        {"number": round_number, "pivot": rng.randrange(size)}
        for round_number in range(SHUFFLE_PASSES)
    ]

    def swap_or_not(current: Column, round_params: Column) -> Column:
        partner = pmod(round_params["pivot"] - current, lit(size))
        pair_hash = random_bits(
            seed, stream, greatest(current, partner), round_params["number"]
        )
        return when(pair_hash < 0, partner).otherwise(current)

    rounds_array = collection_literal(rounds, "array<struct<number:int,pivot:bigint>>")
    return aggregate(rounds_array, index.cast("bigint"), swap_or_not)
