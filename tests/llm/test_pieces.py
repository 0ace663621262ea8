import os
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm import pieces, queries
from gridspark.llm.lattice import Trie
from tests.llm.support import (
    collect_by_id,
    create_df,
    prose,
    records,
    read_sample_table,
)

TEXTS = st.lists(
    st.text(" aehinrst\n\ré漢😀=", max_size=40) | st.text(st.characters(codec="utf-8")),
    max_size=8,
)


@pytest.fixture(scope="module")
def library():
    tokenizer_dir = os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the tokenizers."
    )
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, pieces.DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary(library):
    return pieces.Vocabulary.of(library)


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return vocabulary.lattice()


def encode_texts(texts, vocabulary, lattice=None):
    chunks = pieces.encode_batch(
        pa.array(texts, pa.string()), vocabulary, lattice or vocabulary.lattice()
    )
    return [ids for chunk in chunks for ids in chunk.to_pylist()]


@given(texts=TEXTS)
@settings(deadline=None, derandomize=True)
def test_token_ids_match_sentencepiece(library, vocabulary, lattice, texts):
    texts = [text.replace(pieces.SPACE_MARKER, "") for text in texts] + [
        " " * 37 + "x",
        "=" * 70,
        "<s></s><0x41>",
    ]
    assert encode_texts(texts, vocabulary, lattice) == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(vocabulary):
    scores = {
        " ": -1.0,
        "a": -2.0,
        "b": -2.5,
        "ab": -4.75,
        "ba": -3.0,
        " a": -2.25,
        "aba": -4.5,
        "bab": -5.25,
    }
    vocabulary = replace(
        vocabulary,
        scores=scores,
        ids={p: n for n, p in enumerate(scores)},
        is_bpe=False,
    )

    def get_best_score(word):
        return (
            max(
                score + get_best_score(word[len(p) :])
                for p, score in scores.items()
                if word.startswith(p)
            )
            if word
            else 0
        )

    words = [
        f"{number:b}"[1:].replace("0", "a").replace("1", "b")
        for number in range(2, 256)
    ]
    for word, ids in zip(words, encode_texts(words, vocabulary), strict=True):
        segmentation = [list(scores)[token_id] for token_id in ids]
        assert ("".join(segmentation), sum(map(scores.get, segmentation))) == (
            f" {word}",
            get_best_score(f" {word}"),
        )


def test_trie_stores_each_prefix_once_in_depth_first_order():
    words = sorted(
        [
            "interest",
            "zoo",
            "international",
            "inter",
            "inter\n",
            "internal",
            "é",
            "\n",
            "\n\n",
        ]
    )
    prefixes = sorted({word[: end + 1] for word in words for end in range(len(word))})
    trie = Trie.of(pa.array(words))
    assert list(zip(trie.characters, trie.depths, strict=True)) == [
        (p[-1], len(p)) for p in prefixes
    ]
    assert [prefixes[node] for node in trie.ends] == words


def test_cache_eviction_does_not_change_token_ids(
    library, vocabulary, lattice, monkeypatch
):
    monkeypatch.setattr("gridspark.llm.lattice.MAX_REMEMBERED", 0)
    for texts in ([prose(1, 300)], ["a few more"]):
        assert encode_texts(texts, vocabulary, lattice) == library.encode(texts)
    assert lattice.remembered < 50


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [None, "", " ", "  a \n\tb  ", "a▁b ▁", "\x00﻿😀", "same", "same"]
    texts += ["xy" * 100_000, prose(1, 200_000)]
    tokenized_df = pieces.tokenise(
        create_df(spark, [(None, text) for text in texts]), vocabulary
    )
    actual = records(
        tokenized_df.withColumn("back", pieces.decode("token_ids", vocabulary))
    )
    assert [row["back"] for row in actual] == texts
    assert [(row["token_ids"], row["n_tokens"]) for row in actual[:2]] == [
        (None, 0),
        ([], 0),
    ]
    round_trip_rows = records(
        pieces.round_trip(
            create_df(spark, [(None, text) for text in texts]), vocabulary
        )
    )
    assert [(row["token_ids"], row["decoded"]) for row in round_trip_rows] == [
        (row["token_ids"], row["back"]) for row in actual
    ]
    assert encode_texts([None, ""], vocabulary) == [None, []]
    assert records(pieces.tokenise(create_df(spark, []), vocabulary)) == []


def test_decode_skips_control_and_invalid_token_ids(spark, library, vocabulary):
    ids = [
        library.bos_id(),
        *library.encode("hello"),
        None,
        -1,
        10**6,
        vocabulary.byte_ids[0xFF],
    ]
    decoded_df = create_df(spark, [(ids,)], "ids array<int>").select(
        pieces.decode("ids", vocabulary)
    )
    assert decoded_df.first()[0] == "hello�"


def test_query_matches_sentencepiece(spark, small_dir, library):
    actual = collect_by_id(queries.piece_round_trips(spark, small_dir))
    for doc in read_sample_table(small_dir, "documents"):
        assert actual[doc["doc_id"]]["token_ids"] == library.encode(doc["text"])
    assert all(row["round_trip"] for row in actual.values())
