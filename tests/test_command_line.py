import pytest

from refreshops.__main__ import build_parser, main
from refreshops.jobs import all_jobs
from refreshops.sources import TableStore
from tests.support import assert_matches_reference_sql, at


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_cli_options_match_job_parameters():
    command = "ready_queue --data-dir a b --out-dir c --throttle-limit 5"
    command += " --cutoff 2026-03-30T09:00+09:00"
    options = build_parser().parse_args(command.split())
    assert options.data_dir == ["a", "b"]
    assert (options.cutoff, options.throttle_limit) == (at("30 00:00"), 5)


def test_report_is_printed_and_saved_under_job_name(
    spark, sample_dir, out_dir, capsys, caplog
):
    main(["completed_jobs", "--data-dir", sample_dir, "--out-dir", out_dir])
    assert "last_success_end_time" in capsys.readouterr().out
    assert "--as-of is not given" in caplog.text
    saved_df = TableStore(spark, out_dir).read("completed_jobs")
    assert_matches_reference_sql(saved_df, "completed_jobs", sample_dir)


@pytest.mark.parametrize("line", ["ready_queue", "error_jobs --publish name"])
def test_write_commands_require_out_dir(line, capsys):
    with pytest.raises(SystemExit):
        main([*line.split(), "--data-dir", "somewhere"])
    assert "--out-dir" in capsys.readouterr().err.splitlines()[-1]


def test_published_result_is_queryable_with_sql(spark, sample_dir, out_dir):
    main(
        [
            "ready_queue",
            "--data-dir",
            sample_dir,
            "--out-dir",
            out_dir,
            "--publish",
            "next_wave",
        ]
    )
    assert_matches_reference_sql(
        spark.sql("SELECT * FROM next_wave"), "ready_queue", sample_dir
    )
