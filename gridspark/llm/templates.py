"""Normalise texts into templates: replace numbers, names and units with typed slots, and hash token windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridspark.llm.batches import make_list_array, concat_ranges, make_struct_array
from gridspark.llm.words import HASH_BASE, INVERSE_HASH_BASE, Words, find, mix64, powers

LITERAL, NUMBER, NAME, UNIT = range(4)

# Symbols that form standalone tokens, and the English words for numbers and common units.
CURRENCY_SIGNS = "$€£¥"
OTHER_UNIT_SIGNS = "%°"
OPERATORS = "+×÷="
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres
    inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees celsius fahrenheit
    watt watts kw kwh volt volts joule joules
"""
# Words that are not treated as a name at the start of a sentence, or as a unit after a number.
COMMON_WORDS = """
    the this that these those there it its i we you each every all some any both no not more less fewer
    and or but so if then than as because while after before since
    of to in on at by for from with into over per about plus minus times
    is are was were be has have had do does did can could would should
    what which who whom whose when where why how
    add calculate compute convert divide evaluate find let multiply round simplify solve subtract write
"""
# Words that agree grammatically with a name or a number. Templates normalise each group to its first word.
AGREEMENT_WORD_GROUPS = (
    "he she they him her them his hers their himself herself themselves",
    "mr mrs ms miss dr",
    "a an",
)
# Separators allowed within one value: between digits ("1,250.5", "3/4") and between words ("twenty-one", "Mary Ann").
DIGIT_JOINERS, WORD_JOINERS = ",./:", " -"
# Units are stemmed to this prefix length, so that "box" and "boxes" can match.
STEM_CHARS = 3
SYMBOLS = CURRENCY_SIGNS + OTHER_UNIT_SIGNS + OPERATORS


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, each with its ``row`` and ``kind``.

    ``value`` is the hash of the whole token, and ``parts[first : first + count]`` holds the hashes of its words.
    """

    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray
    first: np.ndarray
    count: np.ndarray
    parts: np.ndarray

    def hasher(self):
        """Return a rolling hash function of window starts and ends. Slots are hashed by kind only."""
        symbols = np.where(
            self.kind == LITERAL, self.value, self.kind.astype(np.uint64)
        )
        prefix_hashes = np.zeros(len(symbols) + 1, np.uint64)
        inverse_powers = powers(INVERSE_HASH_BASE, len(symbols))
        np.cumsum(symbols * powers(HASH_BASE, len(symbols)), out=prefix_hashes[1:])
        return lambda starts, ends: mix64(
            (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]
        )

    def edges(self, num_texts: int) -> np.ndarray:
        """Return the token offset at which each text starts, followed by the end offset of the last text."""
        return np.searchsorted(self.row, np.arange(num_texts + 1))

    def slots(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the ``kind``, ``value`` and ``parts`` of the slots in each window."""
        slot_positions = np.flatnonzero(self.kind != LITERAL)
        slot_starts, slot_ends = np.searchsorted(slot_positions, [starts, ends])
        indices = slot_positions[concat_ranges(slot_starts, slot_ends - slot_starts)]
        parts = make_list_array(
            self.parts[concat_ranges(self.first[indices], self.count[indices])].view(
                np.int64
            ),
            self.count[indices],
        )
        fields = make_struct_array(
            kind=self.kind[indices].astype(np.int32),
            value=self.value[indices].view(np.int64),
            parts=parts,
        )
        return make_list_array(fields, slot_ends - slot_starts)


class Canonicaliser:
    """Tokenises texts both verbatim and as templates. Case and punctuation do not count as content."""

    def __init__(self):
        word_lists = [
            NUMBER_WORDS,
            CURRENCY_SIGNS + OTHER_UNIT_SIGNS + UNIT_WORDS,
            OPERATORS + COMMON_WORDS,
        ]
        words = Words.of(pa.array([*word_lists, *AGREEMENT_WORD_GROUPS]), SYMBOLS)
        self.known = words.hashes()
        # Append a default entry for out-of-vocabulary words, whose lookup index is -1.
        self.kinds = np.append(
            np.select([words.row == 0, words.row == 1], [NUMBER, UNIT], LITERAL),
            LITERAL,
        )
        self.agrees = np.append(words.row >= len(word_lists), False)
        self.first_of_line = self.known[np.searchsorted(words.row, words.row)]

    def read(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the verbatim tokens and the template tokens.

        A name is any capitalised word other than a common word. A unit is a listed word or the noun after a
        number, as in "5 apples". Adjacent slots of the same kind are merged, and "$5" is normalised to "5 $".
        """
        words = Words.of(texts, SYMBOLS)
        hashes = words.hashes()
        first_char = words.codes[words.start].view("U1")
        gap = words.start - np.roll(words.end, 1)
        prev_char = words.codes[words.start - 1].view("U1")
        is_adjacent = (gap == 1) & (words.row == np.roll(words.row, 1))
        vocab_indices = find(self.known, hashes)
        is_digit = np.strings.isdigit(first_char)
        is_upper = np.strings.isupper(first_char)

        kind = np.where(is_digit, NUMBER, self.kinds[vocab_indices]).astype(np.int8)
        follows_number = (
            np.roll(kind == NUMBER, 1)
            & is_adjacent
            & (np.strings.isspace(prev_char) | (prev_char == "-"))
        )
        kind[follows_number & (vocab_indices < 0) & ~is_digit] = UNIT
        kind[is_upper & ((vocab_indices < 0) | (kind == UNIT) & ~follows_number)] = NAME

        is_token_start = np.ones(len(kind), bool)
        merge_candidates = np.flatnonzero(
            is_adjacent & (kind == np.roll(kind, 1)) & (kind != LITERAL)
        )
        joiner_masks = (
            np.isin(prev_char[merge_candidates], list(joiners))
            for joiners in (DIGIT_JOINERS, WORD_JOINERS)
        )
        is_token_start[merge_candidates] = ~np.where(
            is_digit[merge_candidates], *joiner_masks
        )
        starts = np.flatnonzero(is_token_start)
        word_counts = np.diff(starts, append=len(kind))
        canonical = np.where(
            self.agrees[vocab_indices], self.first_of_line[vocab_indices], hashes
        )
        canonical[~is_token_start] = mix64(
            canonical[~is_token_start] + np.roll(canonical, 1)[~is_token_start]
        )
        token_hashes = np.add.reduceat(canonical, starts)

        order = np.arange(len(starts))
        amount_indices = np.flatnonzero(((kind == NUMBER) & (gap == 0))[starts])
        amount_indices = amount_indices[
            np.isin(prev_char[starts[amount_indices]], list(CURRENCY_SIGNS))
        ]
        order[amount_indices], order[amount_indices - 1] = (
            amount_indices - 1,
            amount_indices,
        )
        starts = starts[order]
        parts = np.where(kind == UNIT, words.hashes(STEM_CHARS), hashes)
        template = Tokens(
            words.row[starts],
            kind[starts],
            token_hashes[order],
            starts,
            word_counts[order],
            parts,
        )
        return (
            Tokens(
                words.row,
                np.zeros_like(kind),
                hashes,
                starts[:0],
                word_counts[:0],
                parts[:0],
            ),
            template,
        )
