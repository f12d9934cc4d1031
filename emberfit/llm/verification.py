"""Verify blocks of MinHash candidates to produce links between similar documents.

Each tile's pairs are first pruned with a Bayesian test on their signatures. Text is then fetched,
once per tile, only for documents in the remaining pairs, for the exact similarity check. Each task
emits its links as a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from emberfit.llm.batches import map_batches, slice_batches, get_text_buffers
from emberfit.llm.components import LABELS_SCHEMA, build_star_forest
from emberfit.llm.membership import bloom_filter_by_ids
from emberfit.llm.minhash import MinHashSettings
from emberfit.llm.pairing import TILE_KEYS, deal_into_tiles, iter_tiles
from emberfit.llm.words import hash_words, build_shingle_sets
from emberfit.operators.skew import find_hot_keys, salted_join
from emberfit.sources.workspace import materialize

ALL_BANDS = -1

# Build-side shingles held in memory per cell of the exact check. The probe side is streamed.
HELD_SHINGLES = 4_000_000

CANDIDATES_SCHEMA = "cell binary, id bigint, partners array<bigint>"
CANDIDATES_ARROW_SCHEMA = pa.schema(
    {"cell": "binary", "id": "int64", "partners": pa.list_(pa.int64())}
)


def find_verified_links(
    blocks_df: DataFrame,
    signatures_df: DataFrame,
    texts_df: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return links connecting all similar documents in a tile that differ in ``component``.

    ``blocks_df`` must be prepared for ``deal_into_tiles``. A pair is compared only if the tile's
    ``band`` is its first shared band, or if ``band`` is ``ALL_BANDS`` and the pair shares any band.
    """
    candidates_df = materialize(
        _prune_candidates(blocks_df.join(signatures_df, "id"), settings), "survivors"
    )
    candidate_ids_df = materialize(
        candidates_df.select("id").distinct(), "surviving-ids"
    )
    candidate_texts_df = bloom_filter_by_ids(texts_df, candidate_ids_df)
    # The pivot of a very large group appears in all of that group's cells, which skews the join.
    hot_keys = find_hot_keys(candidates_df, ["id"], row_id=["cell"])
    joined_df = salted_join(
        candidates_df, candidate_texts_df, ["id"], hot_keys, "inner"
    )
    return materialize(_verify_candidates(joined_df, settings), "links")


def _prune_candidates(members_df: DataFrame, settings: MinHashSettings) -> DataFrame:
    def prune_partition(batches):
        for batch, tile_slices in iter_tiles(batches):
            signatures = get_text_buffers(batch["signature"])[0].reshape(len(batch), -1)
            ids, components, sizes, bands = (
                np.asarray(batch[name]) for name in ("id", "component", "size", "band")
            )
            tile_keys = np.column_stack([batch[name] for name in TILE_KEYS])
            rows = []
            for left, right in tile_slices:
                is_candidate = components[left, None] != components[right]
                is_candidate &= settings.reaches_threshold(
                    np.minimum(sizes[left, None], sizes[right]),
                    np.maximum(sizes[left, None], sizes[right]),
                )
                pairs = np.array(
                    np.nonzero(np.triu(is_candidate) if left == right else is_candidate)
                )
                pairs += [[left.start], [right.start]]
                pairs = pairs[:, settings.survivors(signatures, *pairs)]
                band = bands[left.start]
                first_band = settings.first_shared_band(signatures, *pairs)
                pairs = pairs[
                    :, first_band >= 0 if band == ALL_BANDS else first_band == band
                ]
                rows += _iter_candidate_rows(
                    tile_keys[left.start].tobytes(), *ids[pairs], sizes[pairs[0]]
                )
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), CANDIDATES_ARROW_SCHEMA
                )

    return map_batches(deal_into_tiles(members_df), prune_partition, CANDIDATES_SCHEMA)


def _iter_candidate_rows(
    tile_key: bytes,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    build_sizes: np.ndarray,
) -> Iterator[tuple]:
    """Yield a row per cell and document of a tile's pairs. Build-side rows have null partners."""
    _, first_indices, inverse = np.unique(
        build_ids, return_index=True, return_inverse=True
    )
    cell_numbers = (build_sizes[first_indices].cumsum() // HELD_SHINGLES)[inverse]
    for cell_number in np.unique(cell_numbers):
        cell, pair_indices = xxh3_128_digest(
            tile_key + cell_number.tobytes()
        ), np.flatnonzero(cell_numbers == cell_number)
        yield from (
            (cell, doc_id, None) for doc_id in np.unique(build_ids[pair_indices])
        )
        pair_indices = pair_indices[np.argsort(probe_ids[pair_indices], kind="stable")]
        doc_ids, starts = np.unique(probe_ids[pair_indices], return_index=True)
        yield from (
            (cell, *row)
            for row in zip(doc_ids, np.split(build_ids[pair_indices], starts[1:]))
        )


def _verify_candidates(
    candidates_df: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def verify_partition(batches):
        build_sets, current_cell = {}, None
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(
                hash_words(batch["payload"]), settings.shingle_words
            ).rows()
            columns = batch.select(CANDIDATES_ARROW_SCHEMA.names).to_pydict().values()
            links = []
            for cell, doc_id, partners, shingles in zip(*columns, shingle_sets):
                if cell != current_cell:
                    build_sets, current_cell = {}, cell
                if partners is None:
                    build_sets[doc_id] = shingles
                else:
                    is_similar = settings.are_similar(
                        shingles, [build_sets[partner] for partner in partners]
                    )
                    links += [
                        (doc_id, partners[index])
                        for index in np.flatnonzero(is_similar)
                    ]
            forest = build_star_forest(*np.array(links, np.int64).reshape(-1, 2).T)
            yield pa.record_batch(list(forest), ["id", "component"])

    partitioned_df = candidates_df.repartition("cell")
    sorted_df = partitioned_df.sortWithinPartitions(
        "cell", partitioned_df.partners.isNotNull()
    )
    return map_batches(sorted_df, verify_partition, LABELS_SCHEMA)
