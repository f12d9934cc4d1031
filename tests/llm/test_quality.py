import zlib

import numpy as np
import pyarrow as pa
import pytest

from emberfit.llm import jobs
from emberfit.llm.additive_model import AdditiveSettings, fit_additive_model
from emberfit.llm.quality import drop_low_quality, score_quality, train_quality_model
from emberfit.llm.text_features import FEATURES, extract_text_features
from tests.helpers import read_input, write_input
from tests.llm import plain_quality
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    generate_random_words,
    create_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_extracts_features_from_sample_null_and_empty_texts():
    features = extract_text_features(pa.array(["Ab ab\nAb ab\n1#", None, ""]))
    features_by_name = dict(zip(FEATURES, features[0]))
    assert (features_by_name["words"], features_by_name["distinct_word_share"]) == (
        5,
        2 / 5,
    )
    assert (features_by_name["upper_case_share"], features_by_name["symbol_share"]) == (
        2 / 14,
        1 / 14,
    )
    assert (
        features_by_name["distinct_line_share"]
        == features_by_name["distinct_triple_share"]
        == 2 / 3
    )
    assert not features[1:].any()


def test_features_and_model_scores_match_reference_implementation(spark, tiny_dir):
    texts = [
        *read_input(tiny_dir, "documents")["text"].to_pylist()[:110],
        None,
        "",
        "é É\n\na a",
    ]
    reference_features = list(map(plain_quality.features_of, texts))
    np.testing.assert_allclose(
        extract_text_features(pa.array(texts)), reference_features, rtol=1e-12
    )

    labels = [
        int((len(text) > 1500) != (doc_id % 7 == 0))
        for doc_id, text in enumerate(texts[:70])
    ]
    settings = AdditiveSettings(
        8, cycles=3, interactions=2, interaction_cycles=2, min_leaf_rows=5
    )
    corpus_df = create_documents_df(spark, texts)
    labels_df = create_df(spark, enumerate(labels), LABELS_SCHEMA)
    model = train_quality_model(corpus_df, labels_df, settings=settings)
    reference_scorer = plain_quality.fit(reference_features[:70], labels, settings)
    actual = [
        row.score for row in score_quality(corpus_df, model).orderBy("doc_id").collect()
    ]
    np.testing.assert_allclose(
        actual, list(map(reference_scorer, reference_features)), rtol=1e-9
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model) -> float:
        return ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()

    main_effects_model, interaction_model = (
        fit_additive_model(
            features[:4000], labels[:4000], AdditiveSettings(interactions=count)
        )
        for count in (0, 1)
    )
    assert [term for term in interaction_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        held_out_accuracy(main_effects_model) < 0.6
        and held_out_accuracy(interaction_model) > 0.93
    )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    # The low-quality documents are synthetic.
    texts = [
        ("### " if seed % 4 == 0 else " ").join(generate_random_words(seed, 60))
        for seed in range(120)
    ]
    texts += [None, "", " ".join(generate_random_words(0, 80_000))]
    corpus_df = create_documents_df(spark, texts)
    corpus_df = with_conflicting_columns(corpus_df.union(corpus_df.where("doc_id = 1")))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    labels += [(0, 0), (1, 0), (2, None), (3, 7), (None, 1), (999, 1)]
    model = train_quality_model(
        corpus_df, create_df(spark, labels, LABELS_SCHEMA), max_training_rows=90
    )
    scores = score_quality(corpus_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(texts) + 1 and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[120] == dict(scores)[121]
    filtered_df = drop_low_quality(
        corpus_df.where("doc_id BETWEEN 100 AND 119"), model, 0.3
    )
    assert filtered_df.dtypes == corpus_df.dtypes
    assert set(collect_by_id(filtered_df)) == {
        doc_id for doc_id in range(100, 120) if doc_id % 4
    }


@pytest.mark.parametrize("texts", [[], ["unlabelled"]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    corpus_df = create_documents_df(spark, texts)
    model = train_quality_model(corpus_df, create_df(spark, [], LABELS_SCHEMA))
    assert [row.score for row in score_quality(corpus_df, model).collect()] == [
        0.5
    ] * len(texts)


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, small_dir, tmp_path
):
    results = collect_by_id(jobs.classify_quality(spark, small_dir))
    assert all(
        row == (is_held_out(doc_id), row[1], row[1] >= 0.3)
        for doc_id, row in results.items()
    )
    labels_table = read_input(small_dir, "labels")
    labels = labels_table.to_pylist()
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    for quality, min_recall in ((0, 0.8), (1, 0.95)):
        predicted = [
            results[row["doc_id"]][2] for row in held_out if row["quality"] == quality
        ]
        assert predicted.count(quality) >= min_recall * len(predicted)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    write_input(tmp_path, "labels", pa.Table.from_pylist(labels, labels_table.schema))
    write_input(tmp_path, "documents", read_input(small_dir, "documents"))
    assert collect_by_id(jobs.classify_quality(spark, str(tmp_path))) == results
