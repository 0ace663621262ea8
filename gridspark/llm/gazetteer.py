"""Lists of given names and surnames, looked up inside each row with built-in expressions."""

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    crc32,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract_all,
)

# Frequent names in English, German, French and Spanish.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas charles daniel paul peter george bob
    mary patricia jennifer linda elizabeth barbara susan sarah karen emily emma olivia alice anna jane
    hans klaus wolfgang jürgen stefan andreas lukas ursula monika petra sabine julia
    jean pierre michel philippe jacques françois louis marie nathalie isabelle sophie camille
    josé antonio manuel francisco juan carlos miguel luis maría maria carmen ana isabel laura lucía
"""
SURNAMES = """
    smith johnson williams brown jones miller davis wilson anderson taylor moore jackson lee clark doe
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann
    martin bernard dubois durand dupont moreau laurent lefebvre leroy roux
    garcía garcia rodríguez rodriguez gonzález fernández lópez lopez martínez martinez sánchez pérez gómez
"""
# The names become a constant of the plan, which at this many takes some tens of megabytes.
MAX_NAMES = 1_000_000
NAMES_PER_BUCKET = 16


@dataclass(frozen=True)
class Gazetteer:
    """Single words in lower case."""

    given_names: frozenset[str] = frozenset(GIVEN_NAMES.split())
    surnames: frozenset[str] = frozenset(SURNAMES.split())

    def extended(
        self,
        people: DataFrame,
        given_name: str = "given_name",
        surname: str = "surname",
    ) -> "Gazetteer":
        """With the names of a table, such as a customer list. Over ``MAX_NAMES`` different ones raise.

        Nulls and repeats are ignored, case does not matter, and every word of a name counts.
        """

        def words_of(column: str) -> set[str]:
            words = people.select(
                explode(regexp_extract_all(lower(column), lit(r"\S+"), 0))
            ).distinct()
            if len(found := words.limit(MAX_NAMES + 1).toArrow()[0]) > MAX_NAMES:
                raise ValueError(
                    f"A gazetteer holds at most {MAX_NAMES} names of a kind."
                )
            return set(found.to_pylist())

        return Gazetteer(
            self.given_names | words_of(given_name), self.surnames | words_of(surname)
        )


def is_in_word_list(word: Column, words: frozenset[str]) -> Column:
    """Whether the word, in any case, is among the words. A hash picks the few that it is compared with."""
    buckets = [[] for _ in range(1 + len(words) // NAMES_PER_BUCKET)]
    for listed in sorted(words):
        buckets[zlib.crc32(listed.encode()) % len(buckets)].append(listed)
    table = from_json(lit(json.dumps(buckets)), "array<array<string>>")
    return array_contains(
        table[crc32(lower(word).cast("binary")) % len(buckets)], lower(word)
    )
