"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re
from itertools import product
from random import Random
from typing import NamedTuple

from gridspark.llm import decontamination, queries, templates
from gridspark.llm.templates import LITERAL, NAME, NUMBER, UNIT
from tests.llm.support import (
    collect_by_id,
    create_df,
    prose,
    records,
    read_sample_table,
)
from tests.support import collect_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} has {2} {4} of apples and gives {3} {4} to {1} at noon. Then {1} eats {3} {4} of them, so how "
    "much of the {2} {4} does {0} still have?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 3, "kg")
PASSAGE = prose(1, 60)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "why is the sky blue?"),
    (4, "Yes"),
    (5, None),
    (6, ""),
    (None, prose(2, 30)),
    (7, PASSAGE),
]


def test_matches_verbatim_and_reparameterised_items_but_not_near_misses(spark):
    def get_excerpt(num_words):
        return " ".join(PASSAGE.split()[20 : 20 + num_words])

    reparameterised = QUESTION_TEMPLATE.format(
        "Mary Ann", "Zoë", "1,250.5", "twenty-one", "pounds"
    )
    inconsistent_variant = (
        "Carl has 9 kg of apples and gives 4 tons to Dora at noon. Then Emil eats 7 grams of them, so how "
        "much of the 5 pounds does Fritz still have?"
    )
    texts = {
        1: f"Solve This {ORIGINAL_QUESTION} Answer: 9",
        2: ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        3: f"{prose(3, 200_000)}. {reparameterised}",
        4: f"{reparameterised}\n{QUESTION_TEMPLATE.format('Kim', 'Lee', 8, 2, 'tons')}",
        5: f"{prose(4, 20)} {get_excerpt(13)} {prose(5, 20)}",
        6: "Tell me: Why is the sky blue",
        10: inconsistent_variant,
        11: f"{prose(4, 20)} {get_excerpt(12)} {prose(5, 20)}",
        12: f"Yes {prose(2, 30)}",
        13: None,
        14: "",
        None: ORIGINAL_QUESTION,
    }
    docs_df = create_df(spark, [*texts.items(), (1, texts[1])])
    matches_df = decontamination.find_benchmark_matches(
        docs_df, create_df(spark, BENCHMARK, ITEM_SCHEMA)
    ).cache()
    assert collect_rows(matches_df) == [
        (1, 1, 1, False),
        (2, 1, 1, False),
        (3, 1, 1, True),
        (4, 1, 1, True),
        (5, 2, 13 / 60, False),
        (5, 7, 13 / 60, False),
        (6, 3, 1, False),
    ]
    flags = records(decontamination.flag_contamination(docs_df, matches_df))
    assert sorted(row["item_ids"] for row in flags) == [[]] * 6 + [[1]] * 5 + [
        [2, 7],
        [3],
    ]
    assert set(
        collect_by_id(decontamination.drop_matched_documents(docs_df, matches_df))
    ) == {10, 11, 12, 13, 14, None}
    matches_df.unpersist()


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        records(
            decontamination.find_benchmark_matches(
                create_df(spark, []), create_df(spark, BENCHMARK, ITEM_SCHEMA)
            )
        )
        == []
    )
    docs_df = create_df(spark, [(1, ORIGINAL_QUESTION), (2, None)])
    assert (
        records(
            decontamination.find_benchmark_matches(
                docs_df, create_df(spark, [], ITEM_SCHEMA)
            )
        )
        == []
    )


def test_query_matches_substring_search(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = {
        item["item_id"]: normalize(item["text"])
        for item in read_sample_table(sample_dir, "benchmark")
    }
    docs = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    }
    expected = {
        doc_id: [item_id for item_id, passage in items.items() if passage in text]
        for doc_id, text in docs.items()
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    assert {doc_id: row["item_ids"] for doc_id, row in actual.items()} == expected
    assert any(expected.values())


# Placeholders: p and q are names; he is a pronoun; x, y, z and w are numbers; u and v are units or objects.
QUESTION_PATTERNS = [
    "{p} has {x} {u} and buys {y} more. How many does {p} have now?",
    "What is {x}% of {y} {u}?",
    "{p} pays {x} {u} for {y} {v}, {q} pays {z} {u} for {w} {v}. Who pays less?",
    "{p} had {x} {u} and gave {y} {u} to {q}.",
    "Convert {x} km to miles.",
    "{p} earns ${x} a day. If {he} works {y} days and {he} spends ${z}, how much has {he} saved?",
    "What is the mean of {x}, {y}, {z}, {w}, {x}, {y}, {z}, {w}, {x}, {y}, {z}, {w}, {x}, {y}?",
    "Mr. {p} is {x} years older than Ms. {q}. In {y} years, how old will {q} be?",
    "What is {x} + {y}?",
]
PEOPLE = [
    "Sue",
    "Kim",
    "Mary Ann",
    "Zoë",
    "Miles",
    "Will",
    "Jean-Luc",
    "Priya Raman",
    "Oluwaseun",
]
AMOUNTS = ["2", "7", "19", "1,250.5", "0.25", "twenty-one", "three", "3/4", "480"]
UNIT_WORDS = ["kg", "dollars", "apples", "pens", "litres", "furlongs", "boxes"]


def generate_variant(pattern, rng):
    values = [
        *rng.sample(PEOPLE, 2),
        *rng.sample(AMOUNTS, 4),
        *rng.sample(UNIT_WORDS, 2),
    ]
    return pattern.format(
        he=rng.choice(["he", "she"]), **dict(zip("pqxyzwuv", values, strict=True))
    )


class Token(NamedTuple):
    kind: int
    words: tuple[str, ...]


def read_by_hand(text):
    """Return the verbatim and template tokens of the text, using a word-by-word reference tokenizer."""
    units = {
        *templates.UNIT_WORDS.split(),
        *templates.CURRENCY_SIGNS,
        *templates.OTHER_UNIT_SIGNS,
    }
    canonical_forms = {
        word: group.split()[0]
        for group in templates.AGREEMENT_WORD_GROUPS
        for word in group.split()
    }
    common_words = {
        *templates.COMMON_WORDS.split(),
        *templates.OPERATORS,
        *canonical_forms,
    }
    verbatim = []
    tokens = [Token(LITERAL, ())]
    price_indices = []
    for separator, word in re.findall(
        rf"(?s)(.*?)([^\W_]+|[{templates.SYMBOLS}])", text
    ):
        lower, previous = word.lower(), tokens[-1]
        follows_number = previous.kind == NUMBER and separator in (" ", "\n", "-")
        if word[0].isdigit() or lower in templates.NUMBER_WORDS.split():
            kind = NUMBER
        elif lower in common_words:
            kind = LITERAL
        elif word[0].isupper() and not (follows_number and lower in units):
            kind = NAME
        else:
            kind = UNIT if follows_number or lower in units else LITERAL
        verbatim.append(Token(LITERAL, (lower,)))
        if kind == previous.kind != LITERAL and separator in list(
            ",./:" if word[0].isdigit() else " -"
        ):
            tokens[-1] = Token(kind, (*previous.words, lower))
            continue
        price_indices += [len(tokens)] * (
            kind == NUMBER and not separator and previous.words[-1:] == ("$",)
        )
        tokens.append(Token(kind, (canonical_forms.get(lower, lower),)))
    for i in price_indices:
        tokens[i - 1 : i + 1] = tokens[i], tokens[i - 1]
    return verbatim, tokens[1:]


def reference_windows(item):
    def count_literals(start, end):
        return sum(token.kind == LITERAL for token in item[start:end])

    spans = {
        start: end
        for end in range(len(item), 0, -1)
        for start in range(end - 7)
        if count_literals(start, end) >= 4
    }
    if spans or len(item) >= 4 and count_literals(0, None) >= 2:
        spans[max(spans, default=0)] = len(item)
    return [range(*span) for span in spans.items()]


def is_consistent(substitutions):
    def compare_slots(left, right):
        left_words, right_words = (
            {word[: 3 if left.kind == UNIT else None] for word in slot.words}
            for slot in (left, right)
        )
        if (
            left == right
            or left.kind == NAME
            and (left_words <= right_words or right_words <= left_words)
        ):
            return "same"
        return (
            "unsure"
            if left.kind != NUMBER and left_words & right_words
            else "different"
        )

    conflicts = {
        max(first, second)
        for first, second in product(substitutions, repeat=2)
        if (kind := first[0].kind) == second[0].kind
        and [*map(compare_slots, first, second)]
        in [["same", "different"], ["different", "same"]][: 1 + (kind == NAME)]
    }
    return all(item_token.kind != NAME for item_token, _ in conflicts) and len(
        conflicts
    ) * 10 <= len(substitutions)


def coverage_by_hand(doc, item, quoted):
    """Compute item coverage by brute force, aligning the item at every offset in the document."""
    covered = set()
    max_matched = 0
    windows = reference_windows(item)
    for offset in range(-len(item), len(doc)):
        aligned = {
            i: doc[i + offset] for i in range(len(item)) if 0 <= i + offset < len(doc)
        }
        compatible = {
            i
            for i, doc_token in aligned.items()
            if doc_token == item[i] or doc_token.kind == item[i].kind != LITERAL
        }
        matched = {
            i for window in windows if compatible.issuperset(window) for i in window
        }
        if is_consistent(
            {(item[i], aligned[i]) for i in matched if item[i].kind != LITERAL}
        ):
            covered = covered | matched
            max_matched = max(max_matched, len(matched))
    return (
        len(covered) / len(item)
        if 2 * len(covered) >= len(item) or quoted and max_matched >= 13
        else 0
    )


def test_variant_detection_matches_reference_implementation(spark):
    rng = Random(7)
    items = [generate_variant(pattern, rng) for pattern in QUESTION_PATTERNS]
    prefixes = ["", "Suppose ", "Question 4: ", f"{prose(1, 20)}.\n", "Exercise 12 "]
    texts = [
        f"{prefix}{generate_variant(pattern, rng)} Answer: 5"
        for pattern in QUESTION_PATTERNS
        for prefix in prefixes * 2
    ]
    variant_pairs = [
        (doc_id, doc_id // (2 * len(prefixes))) for doc_id in range(len(texts))
    ]
    for words in [text.split() for text in texts * 2]:
        words[rng.randrange(len(words))] = rng.choice(
            [*PEOPLE, *AMOUNTS, *UNIT_WORDS, "", "and so"]
        )
        texts.append(" ".join(words))
    actual = decontamination.find_benchmark_matches(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    actual = {
        (doc_id, item_id): coverage
        for doc_id, item_id, coverage, _ in collect_rows(actual)
    }

    docs, items = (list(enumerate(map(read_by_hand, rows))) for rows in (texts, items))
    expected = {
        (d, i): max(map(coverage_by_hand, doc, item, (True, False)))
        for d, doc in docs
        for i, item in items
    }
    assert actual == {pair: coverage for pair, coverage in expected.items() if coverage}
    assert all(actual.get(pair) == 1 for pair in variant_pairs)
    assert len(variant_pairs) * 1.2 < len(actual) < len(texts) * 0.9


def test_requires_distinct_names_and_reports_items_without_template(spark, caplog):
    items = [
        "Tom had 9 pens and gave 3 pens to Ann.",
        "What is 15% of 80 dollars?",
        "Tom has 5 apples",
        "42",
        None,
    ]
    texts = [
        "Kim had 8 pens and gave 8 pens to Lee.",
        "Kim had 1 box and gave 7 boxes to Lee.",
        "Kim had 8 pens and gave 7 pens to Kim.",
        "Suppose Kim had 8 pens and gave 7 pens to Kim.",
        "Tax is 5% of 20 dollars. Sue has 6 pears.",
        "Tom has 5 apples",
    ]
    benchmark_df = create_df(spark, enumerate(items), ITEM_SCHEMA)
    matches_df = decontamination.find_benchmark_matches(
        create_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_rows(matches_df, "doc_id", "item_id") == [(0, 0), (1, 0), (5, 2)]
    assert collect_rows(decontamination.items_without_template(benchmark_df)) == [
        (2, True),
        (3, False),
        (4, False),
    ]
    assert "3 benchmark items have no template" in caplog.text
