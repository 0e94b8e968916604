import pytest

from tests.comparing import assert_matches_definition
from tillhouse.cli import main


@pytest.mark.parametrize("command", ["build", "refresh"])
def test_failed_checks_return_nonzero_exit_code(
    spark, awkward_dir, tmp_path, capsys, command
):
    assert (
        main(
            [
                command,
                "--source",
                awkward_dir,
                "--warehouse",
                str(tmp_path),
                "--schema-prefix=cli_",
            ],
            spark,
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert "monthly_revenue" in stdout and "data checks failed" in stdout
    assert spark.catalog.tableExists("cli_marts.fct_orders")


def test_stale_sources_return_nonzero_exit_code(spark, sample_dir):
    assert main(["freshness", "--source", sample_dir, "--now=2000-01-01"], spark) == 0
    assert main(["freshness", "--source", sample_dir, "--now=2100-01-01"], spark) == 1


def test_stream_command_populates_target_table(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "stream",
                "daily_collections",
                "--source",
                awkward_dir,
                "--warehouse",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert_matches_definition(
        spark.table("live.daily_collections"), "daily_collections", awkward_dir
    )


def test_command_requires_input_source(spark):
    with pytest.raises(SystemExit):
        main(["report", "category_paths"], spark)
