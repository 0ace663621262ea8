"""PII candidate span extraction and the labeling functions that vote on the candidates."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gridspark.llm.frames import let
from gridspark.llm.gazetteer import Gazetteer, is_in_word_list
from gridspark.llm.spans import locate_matches, scan

# Words that indicate a place, organisation or title of a work rather than a person.
IMPERSONAL_WORDS = """
    the a an of and in on at for this that is der die das und le les des et el los las
    license licence public general version university college institute school hospital museum church
    company corporation inc ltd gmbh foundation bank press park street road avenue square airport river
    sir madam customer customers team user member reader friends valued
"""
MAIL_PROVIDERS = (
    "gmail googlemail yahoo hotmail outlook icloud aol proton protonmail gmx orange"
)
# Role-based email addresses, private and loopback IP ranges, and placeholder values.
IMPERSONAL_VALUE_PATTERN = (
    r"(?i)^(info|admin|support|sales|contact|no-?reply|webmaster)@|^(10|127|192\.168|0)\.[0-9.]+$"
    r"|x{6}|0{7}|your[_-]|changeme|placeholder"
)
# Issuer (IIN) prefixes of the major card networks.
CARD_ISSUER_PATTERN = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
# Preceding context words that mark a span as personal data or as a non-personal identifier.
PERSONAL_CUES = "my his her their mein meine mon ma mi contact reach kontakt contacto"
NON_PERSONAL_CUES = "version release build order invoice isbn sku serial tracking item model ticket commit checksum"
QUANTITY_SUFFIX_PATTERN = r"^ ?(?:%(?!%)|€|(?:kg|km|bytes|units)\b)"

EMAIL_LOCAL_CHARS = "A-Za-z0-9._%+-"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
# Matches the rest of a name word after its first capital, as in "Ann", "O'Neill", "McKay" or "Jean-Luc".
NAME_TAIL_PATTERN = r"(?:['’]\p{Lu})?+\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
# Honorifics and greetings that directly precede a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora"
GREETINGS = "dear regards sincerely liebe lieber cher chère estimado estimada"
# Lowercase particles within a name, as in "Vincent van Gogh".
NAME_PARTICLES = "van von de da di del la bin ibn"


def any_word_pattern(words: str) -> str:
    return "(?:" + "|".join(map(re.escape, words.split())) + ")"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return ~value.rlike(r"(?:^|\.)0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


@dataclass(frozen=True)
class SpanSource:
    """A regex that extracts candidate spans of one PII kind.

    Only texts containing ``trigger`` are scanned. ``valid`` is the format validator, and ``cues`` are context
    words that typically precede such a span. Valid spans from a ``certain`` source are kept regardless of votes.
    """

    kind: str
    trigger: str
    pattern: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    certain: bool = False


def _name_pattern() -> str:
    """Build the name regex: 1-4 words after a title, 2-4 after a greeting, or else the last two of a capitalised run.

    A capitalised word before those two usually just starts the sentence. Initials and particles are not counted.
    """
    word = rf"(?!{any_word_pattern(f'{TITLES} {GREETINGS.title()}')}(?!\p{{L}}))\p{{Lu}}{NAME_TAIL_PATTERN}(?!\p{{L}})"
    next_word = rf"(?: (?:\p{{Lu}}\. |{any_word_pattern(NAME_PARTICLES)} ){{0,2}}+(?=\p{{Lu}}){word})"
    after_title = rf"(?<=\b{any_word_pattern(TITLES)}\.? ){word}{next_word}{{0,3}}+"
    after_greeting = rf"(?<=(?iu:\b(?:{any_word_pattern(GREETINGS)},?|name(?: is|:))\s)){word}{next_word}{{1,3}}+"
    last_two = (
        rf"{word}{next_word}(?! (?:\p{{Lu}}\. ){{0,2}}+\p{{Lu}}{NAME_TAIL_PATTERN})"
    )
    return rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{after_title}|(?={word}{next_word})(?:{after_greeting}|{last_two}))"


MAIL_CUES = "email e-mail mail mailto write courriel correo"
PHONE_CUES = "phone tel telephone call mobile cell fax telefon téléphone teléfono"
# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
SPAN_SOURCES = (
    SpanSource(
        "email",
        "@",
        rf"(?:\G|(?<![{EMAIL_LOCAL_CHARS}]))[{EMAIL_LOCAL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        MAIL_CUES,
        lambda value: value.isNotNull(),
        certain=True,
    ),
    SpanSource(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "ip host client login",
        _is_ip,
        certain=True,
    ),
    SpanSource(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        "card visa mastercard karte carte tarjeta",
        _is_card,
        True,
    ),
    SpanSource(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", PHONE_CUES, _is_phone, certain=True
    ),
    SpanSource(
        "phone",
        "digit",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9]|\w)",
        PHONE_CUES,
        lambda value: when(value.rlike(r"^\(|-.*-"), True),
    ),
    SpanSource(
        "national_id",
        "digit",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn social security taxpayer",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    SpanSource(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "iban account konto compte cuenta",
        _is_iban,
    ),
    SpanSource(
        "address",
        "digit",
        rf"[0-9](?<![\w.].)[0-9]{{0,4}}(?: {CAPITALISED_WORD_PATTERN}){{1,3}} (?:Street|Road|Avenue|Lane|Drive|Boulevard)\b",
        "address lives live living resides ship deliver",
        lambda value: value.isNotNull(),
    ),
    SpanSource(
        "secret",
        "digit",
        r"""(?<=["'=: ])(?=[\w/+-]{20})(?<=["'=:]|[=:] |[Bb]earer )[\w/+-]++(?:\.[\w-]{20,}+){0,2}+(?![@.]\w)""",
        "token secret password passwd key apikey bearer authorization",
        lambda value: when(
            value.rlike("^(?:[^0-9]*+[0-9]++){3}") & value.rlike("[A-Za-z]"), True
        ),
    ),
    SpanSource("name", "", _name_pattern(), "named called signed contact author"),
)


def extract_candidates(text: Column) -> Column:
    """Return the matches from all span sources, each with its ``source`` index and a ``valid`` flag."""

    def scan_sources(has_digit: Column) -> Column:
        triggers = (
            has_digit if s.trigger == "digit" else text.contains(s.trigger)
            for s in SPAN_SOURCES
        )
        return array(
            *(
                when(cond, scan(text, s.pattern))
                for cond, s in zip(triggers, SPAN_SOURCES, strict=True)
            )
        )

    def validate(source_idx: Column, match: Column) -> Column:
        checks = (
            when(source_idx == i, s.valid(match.value))
            for i, s in enumerate(SPAN_SOURCES)
            if s.valid
        )
        return struct(
            source_idx.alias("source"),
            coalesce(*checks).alias("valid"),
            match.alias("match"),
        )

    def build_candidates(scanned: Column, source_idx: Column) -> Column:
        return when(
            scanned.isNotNull(),
            transform(
                locate_matches(scanned), lambda match: validate(source_idx, match)
            ),
        )

    return flatten(
        array_compact(
            transform(let(text.rlike("[0-9]"), scan_sources), build_candidates)
        )
    )


def get_source_attribute(
    candidate: Column, getter: Callable[[SpanSource], object]
) -> Column:
    return lit([getter(source) for source in SPAN_SOURCES])[candidate.source]


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes positive (1) or negative (-1) on candidates of its ``kinds`` that pass ``test``.

    A ``strong`` labeler's vote is sufficient on its own, unless another strong labeler votes negative.
    """

    name: str
    sign: int
    kinds: frozenset[str]
    test: Callable[[Column], Column]
    strong: bool = False


def _cue_pattern(words: str, max_words_between: int) -> str:
    return rf"(?iu)(?<!\p{{L}}){any_word_pattern(words)}(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+$"


def _value_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda candidate: candidate.match.value.rlike(pattern)


def _word_in_list(position: int, words: frozenset[str]) -> Callable[[Column], Column]:
    """Return a predicate that checks whether the value's first (1) or last (-1) word is in ``words``."""
    return lambda candidate: is_in_word_list(
        substring_index(candidate.match.value, " ", position), words
    )


def _preceded_by(words: str, max_words_between: int) -> Callable[[Column], Column]:
    return lambda candidate: candidate.match.before.rlike(
        _cue_pattern(words, max_words_between)
    )


def _has_source_cue(candidate: Column) -> Column:
    checks = (
        when(candidate.source == i, _preceded_by(s.cues, 2)(candidate))
        for i, s in enumerate(SPAN_SOURCES)
    )
    return coalesce(*checks)


ALL_KINDS = frozenset(source.kind for source in SPAN_SOURCES)
NAMES = frozenset({"name"})
NUMBERS = frozenset({"ip", "card", "phone", "national_id"})


def build_labelers(gazetteer: Gazetteer) -> tuple[Labeler, ...]:
    common_word_pattern = f"(?i)(^| ){any_word_pattern(IMPERSONAL_WORDS)}( |$)"
    intro_pattern = rf"(?iu)(?<!\p{{L}})(?:{any_word_pattern(TITLES)}\.?|{any_word_pattern(GREETINGS)},?|name(?: is|:))\s+$"
    return (
        Labeler(
            "regex_valid_format",
            1,
            ALL_KINDS - NAMES,
            lambda candidate: candidate.valid,
        ),
        Labeler(
            "regex_failed_check",
            -1,
            NUMBERS | {"iban"},
            lambda candidate: ~candidate.valid,
        ),
        Labeler(
            "regex_impersonal_value",
            -1,
            NUMBERS | {"email", "secret"},
            _value_matches(IMPERSONAL_VALUE_PATTERN),
        ),
        Labeler(
            "gazetteer_given_name",
            1,
            NAMES,
            _word_in_list(1, gazetteer.given_names),
            strong=True,
        ),
        Labeler(
            "gazetteer_surname",
            1,
            NAMES,
            _word_in_list(-1, gazetteer.surnames),
            strong=True,
        ),
        Labeler(
            "gazetteer_common_word",
            -1,
            NAMES,
            _value_matches(common_word_pattern),
            strong=True,
        ),
        Labeler(
            "gazetteer_provider",
            1,
            frozenset({"email"}),
            _value_matches(rf"(?i)@{any_word_pattern(MAIL_PROVIDERS)}\."),
        ),
        Labeler(
            "gazetteer_issuer",
            1,
            frozenset({"card"}),
            lambda c: c.valid & _value_matches(CARD_ISSUER_PATTERN)(c),
        ),
        Labeler("context_own_cue", 1, ALL_KINDS, _has_source_cue),
        Labeler(
            "context_introduction",
            1,
            NAMES,
            lambda c: c.match.before.rlike(intro_pattern),
            strong=True,
        ),
        Labeler(
            "context_personal_cue", 1, ALL_KINDS - NAMES, _preceded_by(PERSONAL_CUES, 3)
        ),
        Labeler(
            "context_thing_cue",
            -1,
            NUMBERS | {"secret"},
            _preceded_by(NON_PERSONAL_CUES, 1),
        ),
        Labeler(
            "context_quantity",
            -1,
            NUMBERS,
            lambda candidate: candidate.match.after.rlike(QUANTITY_SUFFIX_PATTERN),
        ),
    )
