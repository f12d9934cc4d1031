import inspect

import pytest

from emberfit import cli
from emberfit.sources.versioned import read_output
from tests.helpers import read_input


def test_every_job_has_docstring_and_accepts_spark_and_input_dir():
    for job in cli.JOBS.values():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
        assert inspect.getdoc(job)


def test_trains_classifier_from_csv_with_config_overrides(spark, tiny_dir, tmp_path):
    candidates = read_input(tiny_dir, "pulsar_candidates").drop_columns("candidate_id")
    candidates.to_pandas().to_csv(tmp_path / "signals.csv", index=False)
    cli.main(
        [
            "train_pulsar_classifier",
            f"{tmp_path}/signals.csv",
            f"{tmp_path}/out",
            "epochs=2",
        ]
    )
    history = sorted(read_output(spark, f"{tmp_path}/out/history").collect())
    assert [row.epoch for row in history] == [0, 1]
    assert history[0].train_rows > history[0].test_rows > 0


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "in", "out"],
        ["pair_features", "in", "out", "epochs=2"],
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
