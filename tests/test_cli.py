"""Test the CLI and the job registry."""

import inspect
import json

import pytest

from placemill import cli
from placemill.jobs import JOBS
from placemill.sources.store import get_job_store
from tests.expected import EXACT_JOBS
from tests.support import add_rows, rows_of


def test_every_job_has_expected_result_or_dedicated_tests():
    assert JOBS.keys() - EXACT_JOBS == {
        "approx_distinct_places",
        "approx_fetch_quantiles",
        "bill_model",
        "category_model",
        "fetch_pages_live",
        "page_kind_model",
        "place_segments",
        "selector_repair",
    }


def test_every_job_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        inspect.signature(job).bind(spark=None, data_dir="")


def test_writes_report_using_custom_site_config(spark, tmp_path, capsys):
    title = b"<title>Pie, pub, High Street, 1, York - Eat</title>"
    data_dir = add_rows(
        tmp_path / "data", "page_files", [{"file_id": 1, "content": title}]
    )
    (tmp_path / "site.json").write_text(json.dumps({"address_words": ["street"]}))
    site_args = ["--site", f"{tmp_path}/site.json", "--set", "site.title_suffix=Eat"]
    exit_code = cli.main(
        [
            "title_name_address",
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
            *site_args,
        ]
    )

    result_df = get_job_store(spark, str(tmp_path), "title_name_address").read(
        "title_name_address"
    )
    assert (exit_code, rows_of(result_df)) == (0, [(1, "Pie", "High Street, 1, York")])
    assert "commit-000001/title_name_address.parquet" in capsys.readouterr().out


def test_job_prints_report(spark, awkward, tmp_path, capsys):
    fields = "placemill.plans.page_fields:OVERVIEW_FIELDS"
    path_args = ["--input", awkward.folder, "--output", str(tmp_path)]
    assert cli.main(["reparse_extra_fields", *path_args, "--fields", fields]) == 0
    stdout = capsys.readouterr().out
    assert '"rows":' in stdout and "link_count" in stdout


def test_job_with_empty_input_fails_with_error_message(
    spark, awkward, tmp_path, capsys
):
    inputs = f"{add_rows(tmp_path, 'page_metadata', [])},{awkward.folder}"
    assert (
        cli.main(
            ["build_contact_table", "--input", inputs, "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert (
        "there is no metadata" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_missing_inputs_and_invalid_settings_fail_with_error_message(
    spark, tmp_path, capsys
):
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    assert cli.main(["download_pages", *path_args]) == 1
    assert "there is no table url_lines" in capsys.readouterr().err
    assert cli.main(["import_folders", *path_args]) == 1
    assert "there are no crawl folders" in capsys.readouterr().err
    for setting, message in ("limits.pages=3", "limits.max_pages"), (
        "limits.max_pages=x",
        "int",
    ):
        with pytest.raises(SystemExit):
            cli.main(["crawl_walk", *path_args, "--set", setting])
        assert message in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []
