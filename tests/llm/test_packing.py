import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberfit.llm import jobs
from emberfit.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    pad_sequences,
    shuffle_sequences,
)
from emberfit.llm.packing_plan import (
    SubsetSumIndex,
    best_fit_decreasing,
    plan_sequences,
)
from tests.helpers import collect_sorted_tuples, read_input
from tests.llm.helpers import (
    create_documents_df,
    load_reference_tokenizer,
    generate_random_words,
    create_df,
    with_conflicting_columns,
)

LENGTHS = st.lists(st.integers(1, 40), max_size=60)
SEQUENCES_SCHEMA = "sequence_id int, ids binary, pieces array<struct<length: bigint>>"


def build_length_histogram(lengths, capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return sorted(
        sorted(length_counts.elements())
        for length_counts, count in patterns
        for _ in range(count)
    )


def reference_best_fit(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(feasible_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def reference_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer, pieces = load_reference_tokenizer(), []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            piece_tokens = np.array(token_ids[max(end - capacity, 0) : end], "<u4")
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    return sorted(pieces)


def count_gapless_sequences(packed_rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(LENGTHS)
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    sequences = expand_patterns(plan_sequences(build_length_histogram(lengths, 40)))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(0 < sum(sequence) <= 40 for sequence in sequences)


@given(LENGTHS)
def test_histogram_best_fit_matches_per_piece_reference(lengths):
    sequences = expand_patterns(
        best_fit_decreasing(build_length_histogram(lengths, 40))
    )
    assert sorted(map(sum, sequences)) == reference_best_fit(lengths, 40)


def test_subset_sum_index_tracks_removals_and_respects_available_counts():
    index = SubsetSumIndex(build_length_histogram([3, 5, 5, 9, 20], 30))
    index.take(9, 1)
    for subset_size in (1, 2, 3):
        sum_counts = Counter(map(sum, product([3, 5, 20], repeat=subset_size)))
        assert index.ways[subset_size].tolist() == [
            sum_counts[total] for total in range(31)
        ]
    actual = [sorted(index.closest(gap)) for gap in (20, 10, 13, 6, 15, 2)]
    assert actual == [[20], [5, 5], [3, 5, 5], [5], [3, 5, 5], []]


def test_exact_complements_use_fewer_sequences_than_best_fit():
    lengths = [44, 44, 24, 24, 22, 22, 10, 10, 60, 40, 71, 15, 14]
    assert len(reference_best_fit(lengths, 100)) == 5
    assert (
        list(
            map(
                sum,
                expand_patterns(plan_sequences(build_length_histogram(lengths, 100))),
            )
        )
        == [100] * 4
    )


@pytest.mark.parametrize("capacity, median", [(1024, 40), (1024, 250), (8192, 600)])
def test_plan_for_billions_of_pieces_is_compact_with_negligible_padding(
    capacity, median
):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(median), 0.8, 10**6).astype(int)
    )
    histogram = build_length_histogram(lengths % capacity + 1, capacity) * 10_007
    plan = plan_sequences(histogram)
    assert len(plan) < 2 * capacity
    total_tokens = histogram @ np.arange(capacity + 1)
    assert sum(pattern.sequences for pattern in plan) * capacity < 1.0001 * total_tokens


def test_documents_round_trip_through_packed_sequences(spark, as_on_a_cluster):
    texts = [" ".join(generate_random_words(seed, seed)) for seed in range(40)] + [
        " ".join(generate_random_words(0, 20_000))
    ]
    texts += [
        None,
        "",
        "é世<|endoftext|>",
        *(" a" * num_tokens for num_tokens in (30, 31, 32, 63, 64)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text")]
    corpus_df = create_df(spark, [*rows, (None, "no id")], "doc_id bigint, text string")
    packed_df = pack_pieces(
        chunk_documents(with_conflicting_columns(corpus_df), 32, 2), 32
    )
    expected = reference_pieces(rows, 32)
    assert sorted(row[:5] for row in packed_df.collect()) == expected

    sequences = assemble_sequences(packed_df, 32).collect()
    assert len(sequences) == count_gapless_sequences(packed_df.collect(), 32)
    assert all(
        len(token_bytes) == 4 * sum(entry.length for entry in pieces)
        for _, token_bytes, pieces in sequences
    )
    unpacked_pieces = [
        (doc_id, piece_index, token_bytes[4 * offset : 4 * (offset + length)])
        for _, token_bytes, pieces in sequences
        for offset, length, doc_id, piece_index in pieces
    ]
    assert sorted(unpacked_pieces) == sorted(
        (row[0], row[1], row[4]) for row in expected
    )


def test_packing_spreads_duplicates_across_tasks_and_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    rows = [(key, key % 97 + 1) for key in range(600)] + [(-1, 7)] * 1200
    pieces_df = create_df(spark, rows, "key int, length int")
    packed_df = pack_pieces(pieces_df, 100)
    min_sequences = math.ceil(sum(length for _, length in rows) / 100)
    assert count_gapless_sequences(packed_df.collect(), 100) <= min_sequences + 2
    assert (
        max(spark.read.parquet(path).count() for path in packed_df.inputFiles()) < 900
    )
    assert collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(5), 100)
    ) == collect_sorted_tuples(packed_df)
    assert collect_sorted_tuples(
        pack_pieces(pieces_df, 100, seed=1)
    ) != collect_sorted_tuples(packed_df)


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    pieces_df = create_df(spark, [(None,), (0,), (-1,), (11,), (10,)], "tokens bigint")
    pieces_df = with_conflicting_columns(pieces_df).selectExpr(
        "*", "1 length", "map(1, 2) copy", "3 offset"
    )
    packed_df = pack_pieces(pieces_df, 10, length="tokens")
    assert packed_df.columns == [*pieces_df.columns[:-1], "sequence_id", "offset"]
    assignments = {
        row.tokens: (row.sequence_id, row.offset) for row in packed_df.collect()
    }
    assert assignments == dict.fromkeys([None, 0, -1, 11], (None, None)) | {10: (0, 0)}


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_pieces(chunk_documents(create_documents_df(spark, []), 8, 2), 8)
    assert packed_df.collect() == assemble_sequences(packed_df, 8).collect() == []
    with pytest.raises(ValueError):
        chunk_documents(create_documents_df(spark, []), 0, 2)


def test_job_matches_reference_tokenizer_and_uses_no_more_sequences_than_best_fit(
    spark, small_dir
):
    documents = read_input(small_dir, "documents")
    expected = reference_pieces(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()), 1024
    )
    packed_rows = jobs.plan_packing(spark, small_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    baseline_loads = reference_best_fit([row[3] for row in expected], 1024)
    assert count_gapless_sequences(packed_rows, 1024) <= len(baseline_loads)


@pytest.mark.parametrize("count", [0, 1, 997])
def test_shuffling_renumbers_whole_sequences_without_gaps(spark, count):
    rows = [(sequence_id, sequence_id) for sequence_id in [None, *range(count)]] * 2
    packed_df = create_df(spark, rows, "before bigint, sequence_id bigint")
    id_pairs = set(shuffle_sequences(packed_df).collect())
    id_mapping = dict(id_pairs)
    assert len(id_pairs) == count + 1 and id_mapping.pop(None) is None
    assert sorted(id_mapping.values()) == list(range(count))
    if count > 1:
        permutation = [id_mapping[sequence_id] for sequence_id in range(count)]
        assert (
            abs(
                np.corrcoef([permutation[1:], permutation[:-1], range(count - 1)])
                - np.eye(3)
            ).max()
            < 0.12
        )
        assert len(id_pairs & set(shuffle_sequences(packed_df, seed=1).collect())) < 10


def test_sequence_job_preserves_all_pieces_and_shuffles_sequences(spark, small_dir):
    documents = read_input(small_dir, "documents")
    expected = reference_pieces(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()), 1024
    )
    sequences = sorted(jobs.pack_sequences(spark, small_dir).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    unpacked_pieces = [
        (doc_id, piece_index, token_bytes[4 * offset : 4 * (offset + length)])
        for _, token_bytes, pieces in sequences
        for offset, length, doc_id, piece_index in pieces
    ]
    assert sorted(unpacked_pieces) == [(row[0], row[1], row[4]) for row in expected]
    max_piece_lengths = [sequence.pieces[0].length for sequence in sequences]
    assert (
        abs(np.corrcoef(max_piece_lengths, range(len(max_piece_lengths)))[0, 1]) < 0.2
    )


def test_pad_sequences_resets_positions_per_piece_and_excludes_padding_from_segments(
    spark,
):
    short_row = 0, np.array([7, 2, 2], "<u4").tobytes(), [(2,), (1,)]
    full_row = 1, np.array([70_000, 8, 9, 2], "<u4").tobytes(), [(4,)]
    sequences_df = create_df(
        spark,
        [short_row, (None, None, None), full_row, (2, b"", []), short_row],
        SEQUENCES_SCHEMA,
    )
    padded_df = pad_sequences(
        sequences_df.selectExpr("*", "1 lengths", "2 input_ids").coalesce(1), 4, 2
    )
    assert collect_sorted_tuples(padded_df) == [
        *[(0, [7, 2, 2, 2], [0, 1, 0, 0], [1, 1, 2, 0])] * 2,
        (1, [70_000, 8, 9, 2], [0, 1, 2, 3], [1, 1, 1, 1]),
        *((sequence_id, [2] * 4, [0] * 4, [0] * 4) for sequence_id in (2, None)),
    ]
    assert pad_sequences(sequences_df.limit(0), 4, 2).collect() == []


@pytest.mark.parametrize("tokens, length", [(5, 5), (3, 2)])
def test_pad_sequences_rejects_oversized_or_inconsistent_sequences(
    spark, tokens, length
):
    sequences_df = create_df(
        spark, [(0, bytes(4 * tokens), [(length,)])], SEQUENCES_SCHEMA
    )
    with pytest.raises(Exception, match="does not fit"):
        pad_sequences(sequences_df, 4, 0).collect()


def test_model_input_segments_match_document_pieces(spark, tiny_dir):
    documents = read_input(tiny_dir, "documents")
    segments = []
    expected = reference_pieces(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()), 1024
    )
    for row in jobs.pack_model_inputs(spark, tiny_dir).collect():
        input_ids, position_ids, segment_ids = np.array(row[1:], "<u4")
        assert len(input_ids) == 1024 and (input_ids[segment_ids == 0] == 2).all()
        for segment_mask in (
            segment_ids == segment_id for segment_id in range(1, segment_ids.max() + 1)
        ):
            assert position_ids[segment_mask].tolist() == list(
                range(segment_mask.sum())
            )
            segments.append(input_ids[segment_mask].tobytes())
    assert sorted(segments) == sorted(piece[4] for piece in expected)
