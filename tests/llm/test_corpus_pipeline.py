from collections import Counter

import corpus_pipeline
from emberfit.llm.jobs import DEFAULT_MIXTURE
from emberfit.sources.workspace import materialize
from tests.helpers import read_input, write_input
from tests.llm.helpers import (
    WORD_PATTERN,
    brute_force_duplicate_groups,
    load_reference_tokenizer,
    reference_source_targets,
    create_df,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Fake password used only for testing.
SECRET = "k3J9xQ7mP2vL8nR4"


def assert_sources_are_on_target(input_rows, output_rows) -> None:
    """Assert each source is within half its longest document of its target, as documents are not split."""

    def get_word_counts(rows, source) -> list[int]:
        return [
            len(WORD_PATTERN.findall(row.text or ""))
            for row in rows
            if row.source == source
        ]

    totals = {
        source: sum(get_word_counts(input_rows, source))
        for source in {row.source for row in input_rows}
    }
    for source, target in reference_source_targets(totals, DEFAULT_MIXTURE).items():
        assert (
            abs(sum(get_word_counts(output_rows, source)) - target)
            <= max(get_word_counts(input_rows, source)) / 2
        )


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    documents = read_input(tiny_dir, "documents").to_pylist()
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input(tiny_dir, "labels").to_pylist()
    }
    quality_texts = [
        row["text"]
        for row in documents
        if labels.get(row["doc_id"]) and row["n_chars"] > 1500
    ]
    rows = [tuple(row.values()) for row in documents] + [
        (-1, f"{quality_texts[0]} password = {SECRET}", "en", None, None),
        (1001, quality_texts[1], "en", "src1", 5),
        (1001, quality_texts[1], "en", "src1", 5),
        (1002, quality_texts[2].replace(" ", "### "), None, "src1", 5),
        (1003, None, None, None, None),
        (1004, "", "en", "src2", 0),
        (1005, "\n".join(quality_texts), "en", "src2", 0),
        (None, quality_texts[3], "en", "src3", 0),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, tiny_dir), name)
        results.append(docs_df.collect())
    accepted, deduped, redacted, mixed, encoded = results

    texts = {row.doc_id: row.text for row in accepted if row.doc_id is not None}
    assert 1002 not in texts and {-1, 1001} <= set(texts)
    assert sum(
        (doc_id in texts) == quality for doc_id, quality in labels.items()
    ) >= 0.95 * len(labels)
    groups = brute_force_duplicate_groups(texts, 5)
    assert sorted(row.doc_id for row in deduped) == sorted(
        doc_id for doc_id in groups if groups[doc_id][2]
    )
    assert len(redacted) == len(deduped)
    (redacted_doc,) = (row for row in redacted if row.doc_id == -1)
    assert redacted_doc.text.endswith(
        " password = [REDACTED]"
    ) and redacted_doc.n_chars == len(redacted_doc.text)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert_sources_are_on_target(redacted, mixed)
    tokenizer = load_reference_tokenizer()
    expected = sorted(
        (row.doc_id, tokenizer.encode(row.text or "").ids) for row in mixed
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected
    assert all(row.decodes_to_text and row.n_tokens == len(row.ids) for row in encoded)


def test_empty_corpus_returns_no_rows(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        write_input(tmp_path, name, read_input(tiny_dir, name).slice(0, 0))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
