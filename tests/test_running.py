"""Tests for the CLI and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallymill import cli
from tallymill.workspace import (
    CHECKPOINT_SETTING,
    intermediate_scope,
    materialize,
    get_shared_folder,
    run_concurrently,
)
from tests.support import assert_df_equal, run_sql


def make_fake_session(master, **conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cli_runs_job(spark, small_dir, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    cli.main(
        [
            "api_endpoint_survey",
            "--input",
            small_dir,
            "--output",
            str(out),
            "--show",
            "2",
        ]
    )
    assert "status_class" in capsys.readouterr().out
    for output_dir in (
        out / "endpoint_answers",
        out / "results" / "api_endpoint_survey",
    ):
        assert_df_equal(
            spark.read.parquet(str(output_dir)),
            run_sql("api_endpoint_survey", small_dir),
        )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_write_job_requires_output_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["market_load", "--input", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_cluster_requires_checkpoint_dir_setting():
    assert (
        get_shared_folder(
            make_fake_session("yarn", **{CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session("yarn"))


def test_intermediate_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3), "before")
    with intermediate_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df, "inside"))
        assert scoped_df.count() == 3
    assert get_table_dir(outer_df).exists()
    assert not get_table_dir(scoped_df).exists()
