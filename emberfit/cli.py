"""Command-line job runner: ``python -m emberfit JOB INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberfit.plans import (
    coupling_models,
    digit_scoring,
    digit_training,
    image_preparation,
    loading,
    networks,
    pair_features,
    profiles,
    pulsars,
    side_tables,
    training_sets,
    updates,
)
from emberfit.sources.versioned import write_output
from emberfit.streaming import classifiers, molecules

Job = Callable[..., DataFrame]

# Training runs many short jobs. Have Spark clean up their state periodically, and have Python
# workers reuse freed array memory instead of requesting it from the OS on every allocation.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "2min",
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        pair_features.first_atom_rows,
        pair_features.attach_pair_atoms,
        pair_features.molecule_end_stats,
        pair_features.pair_features,
        side_tables.enrich_pairs,
        side_tables.lookup_coverage,
        side_tables.reconcile_contributions,
        training_sets.type_training_matrix,
        training_sets.save_training_set,
        training_sets.scale_pair_features,
        training_sets.scale_features_by_type,
        training_sets.split_pairs_by_molecule,
        profiles.profile_tables,
        profiles.category_counts_approx,
        profiles.narrow_tables,
        profiles.narrow_pair_features,
        profiles.coupling_type_summary,
        profiles.type_mean_errors,
        profiles.coupling_quantiles_approx,
        profiles.feature_quantiles_approx,
        loading.read_pair_files,
        loading.load_molecule_files,
        loading.infer_csv_schemas,
        loading.read_candidate_files,
        updates.merge_structure_files,
        updates.refresh_pair_features,
        coupling_models.predict_couplings,
        coupling_models.export_coupling_models,
        coupling_models.score_test_pairs,
        coupling_models.explain_coupling_predictions,
        coupling_models.coupling_feature_importance,
        coupling_models.resume_type_training,
        coupling_models.coupling_holdout_predictions,
        coupling_models.pooled_coupling_model,
        coupling_models.enriched_coupling_model,
        coupling_models.coupling_error_curve,
        coupling_models.coupling_parameter_search,
        pulsars.prepare_candidates,
        pulsars.sample_epoch_batches,
        pulsars.train_pulsar_classifier,
        pulsars.pulsar_predictions,
        pulsars.score_candidates,
        pulsars.pulsar_threshold_curve,
        pulsars.classify_delivered_candidates,
        pulsars.pulsar_adam_step,
        pulsars.resume_network_training,
        image_preparation.load_labelled_images,
        image_preparation.prepare_images,
        image_preparation.sample_image_batch,
        image_preparation.fit_pixel_scaler,
        image_preparation.standardize_images,
        image_preparation.max_pool_images,
        digit_training.train_digit_classifier,
        digit_training.digit_predictions,
        digit_training.train_digit_cnn,
        digit_training.digit_cnn_predictions,
        digit_training.train_digits_full_batch,
        digit_training.digit_cnn_gradient,
        digit_scoring.classify_new_images,
        digit_scoring.score_images_cnn,
        digit_scoring.convolve_images,
        digit_scoring.extract_image_features,
        digit_scoring.image_losses,
        digit_scoring.top_k_accuracy,
        digit_scoring.digit_confusion_matrix,
        digit_scoring.sampled_cnn_accuracy,
        networks.evaluate_networks,
        molecules.stream_pair_files,
        molecules.stream_first_atoms,
        molecules.stream_attach_late_atoms,
        molecules.stream_molecule_stats,
        molecules.stream_predict_couplings,
        classifiers.stream_candidate_scaler,
        classifiers.stream_score_candidates,
        classifiers.stream_classify_images,
        classifiers.stream_image_accuracy,
        classifiers.stream_train_digits,
    )
}


def run_job(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    output_dir: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Run a job. If it does not write its own output, save the result under the job's name."""
    job_kwargs = _bind_job_arguments(job, options)
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **job_kwargs)
    result = job(spark, input_dir, **job_kwargs)
    return write_output(result, f"{output_dir.rstrip('/')}/{job.__name__}")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    summaries = (
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="emberfit",
        description="Run one job on Spark.",
        epilog="jobs:\n\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "input_dir", help="the folder with the input tables or CSV files"
    )
    parser.add_argument("output_dir", help="the folder for the job's tables and models")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="a parameter or setting, such as epochs=10",
    )
    args = parser.parse_args(argv)
    options = dict(option.partition("=")[::2] for option in args.options)
    try:
        _bind_job_arguments(jobs[args.job], options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    builder = SparkSession.builder.appName(f"emberfit {args.job}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    run_job(spark, jobs[args.job], args.input_dir, args.output_dir, options).show(50)


def _bind_job_arguments(job: Job, options: Mapping[str, str]) -> dict:
    """Map CLI options to the job's parameters or to the fields of its ``settings``."""
    signature = inspect.signature(job)
    settings_param = signature.parameters.get("settings")
    default_settings = (
        dataclasses.asdict(settings_param.default) if settings_param else {}
    )
    job_kwargs, overrides = {}, {}
    for name, raw_value in options.items():
        if name in default_settings:
            overrides[name] = _parse_option_value(name, raw_value)
        elif name in signature.parameters:
            is_string = signature.parameters[name].annotation.startswith("str")
            job_kwargs[name] = (
                raw_value if is_string else _parse_option_value(name, raw_value)
            )
        else:
            raise ValueError(f"{job.__name__} has no parameter or setting {name}")
    if overrides:
        job_kwargs["settings"] = dataclasses.replace(
            settings_param.default, **overrides
        )
    signature.bind("spark", "input_dir", **job_kwargs)
    return job_kwargs


def _parse_option_value(name: str, raw_value: str):
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        raise ValueError(
            f"{name} needs a number, true or false, not {raw_value!r}"
        ) from None
