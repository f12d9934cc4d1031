import random

import numpy as np
import pyarrow as pa
import pytest

from emberfit.llm import jobs, near_duplicates, verification
from emberfit.llm.jobs_sql import SHINGLE_COMPONENTS
from emberfit.llm.minhash import MinHashSettings
from emberfit.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from emberfit.llm.words import RaggedArray, count_words, hash_words, build_shingle_sets
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.llm.helpers import (
    WORD_PATTERN,
    brute_force_duplicate_groups,
    collect_by_id,
    create_documents_df,
    generate_random_words,
    build_shingles,
    create_df,
    with_conflicting_columns,
)

BIGRAM_SETTINGS = MinHashSettings(shingle_words=2)
EDGE_CASE_TEXTS = [None, "", " \t\n", "", "One", "oNE\r\n", "É", "é", "a\xa0b"]
EDGE_CASE_TEXTS += ["a b", "b a", "a a a a", "a a"]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            generate_random_words(seed, num_edits),
        )
    )
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )


def measure_survival_rate(shared: int, own: int, num_pairs: int = 2000) -> float:
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(num_pairs, shared + 2 * own), dtype="u8"
    )
    shingle_sets = np.vstack([hashes[:, : shared + own], hashes[:, own:]])
    offsets = np.arange(len(shingle_sets) + 1) * shingle_sets.shape[1]
    signatures = BIGRAM_SETTINGS.signatures(RaggedArray(shingle_sets.ravel(), offsets))
    retained_pairs = BIGRAM_SETTINGS.survivors(
        signatures, np.arange(num_pairs), np.arange(num_pairs, 2 * num_pairs)
    )
    return len(retained_pairs) / num_pairs


@pytest.mark.parametrize("width", [1, 2, 5])
def test_word_and_shingle_counts_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "x\x0by\x0cz\x1cw",
        " ".join(generate_random_words(0, 50) * 2),
    ]
    text_array = pa.array(["sliced off", *texts])[1:]
    assert count_words(text_array).tolist() == [
        len(WORD_PATTERN.findall(text or "")) for text in texts
    ]
    shingle_counts = build_shingle_sets(hash_words(text_array), width).sizes
    assert shingle_counts.tolist() == [
        len(build_shingles(text, width)) for text in texts
    ]


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    assert measure_survival_rate(shared=80, own=10) == 1
    assert measure_survival_rate(shared=50, own=25) == 0


def test_higher_miss_probability_prunes_earlier():
    aggressive_min_matches = MinHashSettings(miss_probability=0.01).least_matches
    assert all(
        a > b for a, b in zip(aggressive_min_matches, MinHashSettings().least_matches)
    )


def test_rejects_settings_with_too_few_hashes():
    with pytest.raises(ValueError, match="too few"):
        MinHashSettings(threshold=0.1, hashes=32)


def test_groups_edge_case_texts_transitive_matches_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(200)]
    long_doc_words = generate_random_words(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 41]) for start in range(0, 24, 4)),
        " ".join(words[100:111]),
        " ".join(words[100:109]),
        " ".join(words[150:175]),
        " ".join(words[150:170]),
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 500, 2),
        " ".join(long_doc_words[:30_000] + generate_random_words(3, 30_000)),
    ]
    corpus_df = with_conflicting_columns(create_documents_df(spark, texts))
    groups = collect_by_id(
        find_near_duplicate_groups(corpus_df, settings=BIGRAM_SETTINGS)
    )
    assert groups == brute_force_duplicate_groups(dict(enumerate(texts)), 2)
    assert [
        groups[len(texts) - offset_from_end][2] for offset_from_end in (6, 4, 2, 1)
    ] == [False, True, False, True]


def test_finds_all_links_in_skewed_buckets(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 48)
    monkeypatch.setattr(verification, "HELD_SHINGLES", 1_000)
    monkeypatch.setattr(near_duplicates, "PROBE_EVERY", 4)
    base_words = generate_random_words(0, 100)
    shared_prefix = generate_random_words(1, 70)
    texts = [
        *(apply_random_edits(base_words, 1 + seed % 8, seed) for seed in range(150)),
        *(
            " ".join(shared_prefix + generate_random_words(seed, 6 + seed % 30))
            for seed in range(200, 260)
        ),
        *[" ".join(generate_random_words(2, 30))] * 100,
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), settings=BIGRAM_SETTINGS
    )
    assert collect_by_id(groups_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(generate_random_words(0, 80))
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, "x"),
        (7, None),
        (8, "b"),
        (8, "a"),
    ]
    corpus_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_by_id(deduplicated_df.select("doc_id", "text")) == {
        5: (text,),
        7: (None,),
        8: ("a",),
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_sql(spark, tiny_dir):
    groups = jobs.group_near_duplicates(spark, tiny_dir).toArrow()
    assert not all(groups["kept"].to_pylist())
    assert_same_rows(groups, run_duckdb_query(tiny_dir, SHINGLE_COMPONENTS))
