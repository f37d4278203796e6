"""Tests for the command-line interface."""

import pandas as pd
import pytest

from tabfold import cli
from tabfold.plans.registry import all_jobs
from tabfold.plans.training.card_models import TREES


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser(all_jobs())
    for arguments in (["--help"], *([name, "--help"] for name in all_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
    assert "--learner.max-trees" in capsys.readouterr().out


def test_learner_params_can_be_overridden_individually(spark, monkeypatch):
    learners = []

    def capture_learner(spark, data_dir, learner=TREES):
        """Record the learner passed to the job."""
        learners.append(learner)
        return spark.range(1)

    monkeypatch.setattr(cli, "all_jobs", lambda: {"remember": capture_learner})
    cli.main(
        [
            "remember",
            "--data-dir",
            "any",
            "--learner.max-trees",
            "7",
            "--learner.learning-rate",
            "0.5",
        ]
    )
    assert (
        learners[0].max_trees,
        learners[0].learning_rate,
        learners[0].max_depth,
    ) == (7, 0.5, TREES.max_depth)


def test_option_without_default_uses_parameter_type():
    arguments = ["retrain_from_feature_table", "--data-dir", "any", "--patience", "7"]
    assert cli.build_parser(all_jobs()).parse_args(arguments).patience == 7
