"""Command-line runner for corpus jobs: ``python -m emberfit.llm JOB INPUT_DIR OUTPUT_DIR``."""

from emberfit.cli import main
from emberfit.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.classify_quality,
        jobs.group_near_duplicates,
        jobs.scan_for_secrets,
        jobs.plan_source_mix,
        jobs.encode_and_decode,
        jobs.store_token_ids,
        jobs.archive_pages,
        jobs.format_conversations,
        jobs.digest_conversations,
        jobs.search_neighbours,
        jobs.group_similar_embeddings,
        jobs.report_periodic_runs,
        jobs.remove_loops,
        jobs.plan_packing,
        jobs.pack_sequences,
        jobs.pack_model_inputs,
        jobs.assign_clusters,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
