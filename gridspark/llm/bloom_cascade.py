"""Exact set membership from a cascade of Bloom filters, in built-in expressions only.

The first level holds the listed keys, the second the other keys that the first wrongly accepts, the
third the listed keys that the second wrongly accepts, and so on until a level makes no mistake
(Larisch et al., 2017). The answer is then exact for every key of the universe it was built over.

The first level is made so selective that it wrongly accepts about as many keys as are listed. The
cascade thus grows with the list, and only with the logarithm of the universe.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    explode,
    expr,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from gridspark.llm.frames import checkpoint_df

WORD_BITS = 64
# A cascade travels inside the query plan. This is 32 MB, or six million keys listed among a trillion.
MAX_BITS = 1 << 28


@dataclass(frozen=True)
class Level:
    """One Bloom filter. Its ``depth`` seeds the hashes, so that levels make independent mistakes."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def build(cls, keys: DataFrame, depth: int, hashes: int, size: int) -> "Level":
        positions = (
            _bit_position(col("key"), depth, lit(number), size)
            for number in range(hashes)
        )
        bits = keys.select(explode(array(*positions)).alias("position"))
        filled = bits.groupBy(expr(f"position div {WORD_BITS}")).agg(
            bit_or(expr(f"shiftleft(1L, int(position % {WORD_BITS}))"))
        )
        words = dict(filled.collect())
        return cls(depth, hashes, tuple(words.get(index, 0) for index in range(size)))

    def accepts(self, key: Column) -> Column:
        # One literal that Catalyst folds into an array, instead of an expression for every word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(number: Column) -> Column:
            position = _bit_position(key, self.depth, number, len(self.words))
            return (
                getbit(
                    words[floor(position / WORD_BITS)],
                    (position % WORD_BITS).cast("int"),
                )
                == 1
            )

        # The plan holds the words once, and most keys are refused by their first two hashes.
        return forall(sequence(lit(0), lit(self.hashes - 1)), is_set)


def _bit_position(key: Column, depth: int, number: Column, size: int) -> Column:
    return pmod(xxhash64(lit(depth), number, key), size * WORD_BITS)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls,
        listed: DataFrame,
        universe: DataFrame,
        bits_per_key: int = 12,
        universe_rows: int | None = None,
    ) -> "Cascade":
        """A cascade for the ``listed`` keys, exact on them and on ``universe``; both have ``key``.

        The universe may repeat keys. It is scanned once, and counted first unless ``universe_rows``
        bounds it. Only what passes the first level is shuffled, after each task has merged its repeats.
        """
        universe_rows = universe.count() if universe_rows is None else universe_rows
        encoded = checkpoint_df(listed.select("key").distinct())
        opposed = universe.select("key")
        levels = []
        total_bits = 0
        while count := encoded.count():
            bits = (
                bits_per_key
                if levels
                else max(bits_per_key, _bits_per_key(universe_rows / count))
            )
            size = math.ceil(count * bits / WORD_BITS)
            total_bits += size * WORD_BITS
            if total_bits > MAX_BITS:
                raise ValueError(
                    f"The cascade needs over {MAX_BITS} bits; split the list."
                )
            level = Level.build(
                encoded, len(levels), max(1, round(bits * math.log(2))), size
            )
            mistakes = opposed.filter(level.accepts(col("key")))
            if not levels:
                mistakes = _subtract_keys(mistakes, encoded)
            levels.append(level)
            encoded, opposed = checkpoint_df(mistakes), encoded
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """A key is listed if an odd number of levels accept it before one refuses."""
        accepted = lit(False)
        for level in reversed(self.levels):
            accepted = level.accepts(key) & ~accepted
        return accepted


def _bits_per_key(strangers: float) -> float:
    """The bits per key with which a Bloom filter wrongly accepts one in so many other keys."""
    return math.log(max(strangers, 1)) / math.log(2) ** 2


def _subtract_keys(keys: DataFrame, listed: DataFrame) -> DataFrame:
    marked = keys.withColumn("listed", lit(False)).unionByName(
        listed.withColumn("listed", lit(True))
    )
    return (
        marked.groupBy("key")
        .agg(bool_or("listed").alias("listed"))
        .filter("NOT listed")
        .select("key")
    )
