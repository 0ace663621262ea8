import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import language, queries
from tests.llm.support import (
    collect_by_id,
    create_df,
    prose,
    records,
    read_sample_table,
)

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "aeioklmnpt", "bb": "aeiorstvzk", "ru": "абвгдеиклмно"}


def spectrum(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return {
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    } - {" "}


def test_kernel_computes_normalized_ngram_overlap():
    texts = ["Banana bandana", "ban, BAN ban!", "Ça va 42 fois", "a", "漢字 ana"]
    expected = [
        [
            len(spectrum(a) & spectrum(b))
            / np.sqrt(len(spectrum(a)) * len(spectrum(b)))
            for b in texts
        ]
        for a in texts
    ]
    kernel = language.Landmarks.of(pa.array(texts), 4).kernel(
        pa.array([*texts, "", "12 !"])
    )
    np.testing.assert_allclose(kernel, [*expected, [0] * 5, [0] * 5], atol=1e-6)


def test_predicts_known_languages_and_handles_unknown_and_edge_case_texts(spark):
    rows = [(0, None, "aa"), (1, "123", "zz"), (2, "xyz", None), (None, "xyz", "aa")]
    for lang, alphabet in ALPHABETS.items():
        rows += [(len(rows) + i, prose(i, 80, alphabet), lang) for i in range(40)]
    model = language.train(create_df(spark, rows + rows[-5:], SCHEMA))
    assert model.languages == tuple(ALPHABETS)

    texts = [
        prose(99, num_words, ALPHABETS[lang])
        for lang, num_words in (("aa", 12), ("bb", 200_000), ("ru", 5))
    ]
    texts += [texts[0].upper(), "漢字かな", None, "", " 42 ?! 😀"]
    docs_df = create_df(
        spark, [(doc_id, text, "ru") for doc_id, text in enumerate(texts)], SCHEMA
    )
    predictions = [
        (row["lang_pred"], row["score"])
        for row in records(language.identify_language(docs_df, model))
    ]
    assert [lang for lang, score in predictions[:3] if 0.5 < score <= 1] == [
        "aa",
        "bb",
        "ru",
    ]
    assert predictions[3] == predictions[0]
    assert predictions[4] == ("aa", pytest.approx(0, abs=0.01))
    assert predictions[5:] == [("und", 0)] * 3


@pytest.mark.parametrize(
    "block_cells", [language.BLOCK_CELLS, 500], ids=["folded", "kernel rows"]
)
def test_predictions_match_dense_ridge_regression(spark, monkeypatch, block_cells):
    monkeypatch.setattr(language, "BLOCK_CELLS", block_cells)
    # Each text equals its own excerpt, so it is a landmark and appears twice in the training examples.
    examples = sorted(
        {
            (prose(seed, 1, alphabet), lang)
            for lang, alphabet in ALPHABETS.items()
            for seed in range(25)
        }
    )
    train_texts, langs = zip(*examples)
    model = language.train(
        create_df(
            spark,
            [(doc_id, *example) for doc_id, example in enumerate(examples)],
            SCHEMA,
        )
    )

    def compute_kernel(texts):
        ngram_sets = [[*map(spectrum, side)] for side in (texts, train_texts)]
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets[1]]
                for a in ngram_sets[0]
            ]
        )

    test_texts = [
        prose(seed, 6, alphabet)
        for alphabet in ALPHABETS.values()
        for seed in range(20, 30)
    ]
    targets = np.array(langs)[:, None] == np.array(model.languages)
    expected_scores = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel(train_texts) + 0.05 / 2 * np.eye(len(train_texts)), targets
    )
    predictions = records(
        language.identify_language(create_df(spark, enumerate(test_texts)), model)
    )
    assert [row["lang_pred"] for row in predictions] == [
        model.languages[i] for i in expected_scores.argmax(axis=1)
    ]
    assert [row["score"] for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-3
    )


def test_training_scales_to_400_languages(spark):
    alphabets = {
        f"l{n:03d}": "".join(Random(n).sample("abcdefghijklmnopqrstuvwxyzäöüéñç", 9))
        for n in range(400)
    }
    rows = [
        (prose(seed, 120, alphabet, vocabulary=150), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(4)
    ]
    docs_df = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    model = language.train(docs_df.filter("doc_id % 4 > 0"))
    assert model.languages == tuple(alphabets)
    predictions = records(
        language.identify_language(docs_df.filter("doc_id % 4 = 0"), model)
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.5 for row in predictions
    )
    with pytest.raises(ValueError, match="400 languages"):
        language.train(docs_df, min_landmarks=11)


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train(create_df(spark, [], SCHEMA))
    assert (
        collect_by_id(
            language.identify_language(create_df(spark, [(1, "word")]), model)
        )[1]["lang_pred"]
        == "und"
    )
    assert records(language.identify_language(create_df(spark, []), model)) == []


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(queries.language_predictions(spark, sample_dir))
    held_out = [
        row
        for row in read_sample_table(sample_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )
