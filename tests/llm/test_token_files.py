import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from emberfit.llm import jobs
from emberfit.llm.seekable import TokenFile
from emberfit.llm.shards import ShardLayout
from emberfit.llm.token_files import read_token_files, write_token_files
from tests.helpers import read_input
from tests.llm.helpers import (
    collect_by_id,
    create_documents_df,
    load_reference_tokenizer,
    generate_random_words,
    create_df,
    with_conflicting_columns,
)


def expected_rows(rows, end_id: int) -> list[tuple]:
    encodings = load_reference_tokenizer().encode_batch(
        [text or "" for _, text in rows]
    )
    token_ids = [[*encoding.ids, end_id] for encoding in encodings]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path, end_id):
    boundary_fragments = [
        " ",
        "\n",
        "\xa0",
        "\u2003",
        "a",
        "é",
        ".",
        "'s",
        "<|endoftext|>",
    ]
    boundary_text = "".join(map("".join, product(boundary_fragments, repeat=4)))
    rows = [(-5, None), (-4, ""), (-3, "twice"), (-3, "twice"), (-2, boundary_text)]
    rows.append((-1, "long " * 50_000))
    rows += [
        (seed * 10**10, " ".join(generate_random_words(seed, 40)))
        for seed in range(200)
    ]
    corpus_df = create_df(
        spark, [*rows[::-1], (None, "no id")], "doc_id bigint, text string"
    )
    layout = ShardLayout(shard_bytes=15_000, file_bytes=4_000)
    corpus_df = with_conflicting_columns(corpus_df)
    manifest_df = write_token_files(corpus_df, str(tmp_path), end_id, layout=layout)
    assert 1 < manifest_df.select("shard").distinct().count() < manifest_df.count()
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == expected_rows(
        rows, end_id
    )


def test_writes_zstd_seekable_format_and_reads_only_requested_frames(spark, tmp_path):
    texts = [" ".join(generate_random_words(seed, 30)) for seed in range(5)]
    expected = expected_rows(list(enumerate(texts)), 0)
    (manifest_entry,) = write_token_files(
        create_documents_df(spark, texts), str(tmp_path), 0
    ).collect()
    content = bytearray((tmp_path / manifest_entry.file).read_bytes())

    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == sum(
        (row[2] for row in expected), []
    )
    assert struct.unpack("<IBI", content[-9:]) == (6, 0x80, 0x8F92EAB1)
    magic, _, compressed_size, decompressed_size, checksum = struct.unpack_from(
        "<5I", content, -9 - 6 * 12 - 8
    )
    first_doc_bytes = np.array(expected[0][2], "<u2").tobytes()
    assert (magic, decompressed_size) == (0x184D2A5E, len(first_doc_bytes))
    assert checksum == xxhash.xxh64_intdigest(first_doc_bytes) % 2**32

    # Simulate corruption by flipping a bit in the frame of document 0.
    content[compressed_size - 3] ^= 1
    (tmp_path / manifest_entry.file).write_bytes(content)
    requested_ids_df = create_df(
        spark, [(3,), (3,), (1,), (99,), (None,)], "doc_id int"
    )
    assert (
        sorted(read_token_files(spark, str(tmp_path), requested_ids_df).collect())
        == expected[1::2]
    )
    with pytest.raises(ValueError, match="document 0 is damaged"):
        TokenFile(pa.BufferReader(bytes(content))).ids_at(0)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(create_documents_df(spark, []), str(tmp_path), 0).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path), spark.range(2)).collect() == []


def test_job_checksums_match_reference_tokenizer(spark, tiny_dir):
    documents = read_input(tiny_dir, "documents").sort_by("doc_id").to_pydict()
    assert collect_by_id(jobs.store_token_ids(spark, tiny_dir)) == {
        doc_id: (
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, offset, token_ids in expected_rows(
            list(zip(documents["doc_id"], documents["text"])), 0
        )
    }
