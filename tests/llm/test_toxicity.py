import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import queries, toxicity
from gridspark.llm.sampling import sample_balanced_by_label
from gridspark.llm.words import Words
from tests.llm.support import (
    collect_by_id,
    create_df,
    prose,
    records,
    read_sample_table,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = ["zzgrob", "qqwump"]


def make_sentences(seed, count):
    return [prose(seed * 1000 + i, 8).capitalize() for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    docs = [(900, None), (901, "")]
    labels = [(900, 0), (901, 1), (902, 1), (None, 1), (1, None), (2, 7), (0, 1)]
    for doc_id in range(240):
        sentences = make_sentences(doc_id, 3 + doc_id % 20)
        if doc_id % 4 == 0:
            sentences[doc_id % 3] += f" {INSULTS[doc_id % 8 // 4]}"
        docs.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, int(doc_id % 4 == 0)))
    return toxicity.train(
        create_df(spark, docs), create_df(spark, labels, LABEL_SCHEMA)
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    toxic_sentence = "Çà ZZGROB 😀 and so on"
    long_text = ". ".join(make_sentences(500, 300))
    texts = [
        None,
        "",
        "?! ...",
        ". ".join(make_sentences(501, 20)),
        f"😀 {long_text}!\n{toxic_sentence}. {long_text}",
        long_text,
    ]
    docs = create_df(spark, [*enumerate(texts), (4, texts[4]), (None, "qqwump")])
    scored = records(toxicity.score_toxicity(docs, model))
    assert [row["predicted"] for row in scored] == [0, 0, 0, 0, 1, 0, 1, 1]
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert [
        texts[4][span["start"] : span["end"]] for span in scored[4]["sentences"]
    ] == [toxic_sentence]
    assert scored[4] == scored[6]
    assert scored[5]["sentences"] == []


def test_sentence_scores_combine_by_noisy_or(spark, model):
    weak_model = toxicity.ToxicityModel(
        model.features, np.full(len(model.features), 0.5), -3.0
    )
    texts = [
        "zzgrob here",
        "qqwump there",
        "zzgrob here! qqwump there",
        "zzgrob. " * 100_000,
    ]
    scored = records(
        toxicity.score_toxicity(create_df(spark, enumerate(texts)), weak_model)
    )
    first_score, second_score, combined_score, repeated_score = (
        row["score"] for row in scored
    )
    assert 0.01 < first_score < 0.99
    assert (combined_score, repeated_score) == (
        pytest.approx(1 - (1 - first_score) * (1 - second_score)),
        1,
    )


def test_long_clean_text_is_not_flagged(spark, model):
    sentences = [*make_sentences(600, 500), "Nice day"] * 100
    texts = [
        ". ".join(sentences),
        ". ".join([*sentences[:777], "You zzgrob", *sentences[777:]]),
    ]
    clean, toxic = records(
        toxicity.score_toxicity(create_df(spark, enumerate(texts)), model)
    )
    assert (clean["predicted"], clean["sentences"]) == (0, []) and clean["score"] < 0.05
    assert [texts[1][span["start"] : span["end"]] for span in toxic["sentences"]] == [
        "You zzgrob"
    ]


def test_scores_match_reference_noisy_or():
    weights = {
        (None, "rude"): 6.0,
        (3, "rud"): 1.5,
        (5, "awful"): 4.5,
        (None, "meh"): 0.5,
    }
    hashes = np.concatenate(
        [Words.of(pa.array([stem])).hashes(length) for length, stem in weights]
    )
    model = toxicity.ToxicityModel(hashes, np.array([*weights.values()]), leak=0.01)
    fragments = [
        "rude ",
        "Rudely ",
        "AWFULLY ",
        "meh ",
        "fine ",
        "é ",
        ". ",
        "!",
        "\n",
        ", ",
    ]
    texts = [
        "".join(Random(seed).choices(fragments, k=seed % 12)) for seed in range(300)
    ]

    def reference_score(text):
        clean_prob = 1 - model.leak * bool(re.search(r"\w", text))
        for sentence in re.split(r"[.!?\n]", text.lower()):
            stems = {
                (n, word[:n])
                for word in re.findall(r"\w+", sentence)
                for n in toxicity.STEM_LENGTHS
            }
            toxic_prob = 1 / (
                1 + np.exp(-toxicity.BIAS - sum(weights.get(stem, 0) for stem in stems))
            )
            clean_prob *= 1 - toxic_prob * (toxic_prob >= toxicity.MIN_SENTENCE_SCORE)
        return 1 - clean_prob

    assert model.score(pa.array(texts)).field("score").to_pylist() == pytest.approx(
        [*map(reference_score, texts)]
    )


def test_all_predictive_stems_are_selected_as_features(spark):
    insults = [f"{i:05x}" for i in range(8000)]
    docs = create_df(spark, enumerate([". ".join(insults)] * 2 + ["Nice day"] * 2))
    sample = docs.select("text", (docs.doc_id < 2).cast("int").alias("label"))
    assert len(toxicity._select_toxic_stems(sample, 2, 2)[0]) > 24_000


def test_learns_insult_that_only_cooccurs_with_another(spark):
    insults = {0: ". zzgrob", 4: ". zzgrob. qqwump"}
    docs = create_df(
        spark,
        [
            (doc_id, ". ".join(make_sentences(doc_id, 6)) + insults.get(doc_id % 8, ""))
            for doc_id in range(240)
        ],
    )
    model = toxicity.train(
        docs,
        create_df(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)],
            LABEL_SCHEMA,
        ),
    )
    assert (
        collect_by_id(
            toxicity.score_toxicity(create_df(spark, [(1, "qqwump")]), model)
        )[1]["predicted"]
        == 1
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = create_df(spark, [(1, "zzgrob")])
    model = toxicity.train(docs, create_df(spark, [], LABEL_SCHEMA))
    assert collect_by_id(toxicity.score_toxicity(docs, model))[1]["predicted"] == 0
    assert records(toxicity.score_toxicity(create_df(spark, []), model)) == []


def test_query_accuracy_on_held_out_documents(spark, samples):
    sample_dir = f"{samples}/sf0.1"
    scored = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    assert len(scored) == len(read_sample_table(sample_dir, "documents"))
    held_out = [
        row
        for row in read_sample_table(sample_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in held_out]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.8
    assert y_pred[y_true == 0].mean() <= 0.02


def test_balanced_sample_respects_limits_and_reweights_labels(spark):
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id", "int(id < 20) AS label", "repeat('x', 10) AS text"
    )
    sample = records(
        sample_balanced_by_label(
            df.drop("label"), df.drop("text"), max_rows=100, max_chars=800
        )
    )
    assert (
        sorted((row["label"], row["weight"]) for row in sample)
        == [(0, 1980 / 40)] * 40 + [(1, 1)] * 20
    )


def test_balanced_sample_keeps_one_text_for_skewed_id(spark):
    df = spark.range(90, numPartitions=2).selectExpr(
        "if(id < 30, 0, id) AS id", "0 AS label", "string(id) AS text"
    )
    sample = records(
        sample_balanced_by_label(
            df.drop("label"), df.drop("text"), max_rows=100, max_chars=800
        )
    )
    assert sorted(int(row["text"]) for row in sample) == [9, *range(30, 90)]
