"""Run a job by name: `python -m placemill build_catalogue --input TABLES --output RESULTS`."""

import argparse
import inspect
import json
import logging
import sys
import warnings
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from pkgutil import resolve_name

from placemill.functions.css import SelectorError
from placemill.jobs import JOBS
from placemill.session import build_session
from placemill.sources.store import get_job_store
from placemill.sources.tables import InputError, NothingWritten

_PREVIEW_ROWS = 5
_ACCEPTED_TYPES = {bool: bool, int: int, float: int | float, str: str, tuple: tuple}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job, print its report and a preview of the result, and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    try:
        job_kwargs = build_job_kwargs(job, _load_settings(options))
    except (ValueError, OSError, ImportError, AttributeError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("placemill").setLevel(logging.INFO)
    spark = build_session(f"placemill {options.job}", dict(options.conf))
    try:
        with warnings.catch_warnings(action="error", category=NothingWritten):
            if "out_dir" in inspect.signature(job).parameters:
                result_df = job(spark, options.input, options.output, **job_kwargs)
            else:
                with get_job_store(
                    spark, options.output, options.job
                ).commit() as commit:
                    result_df = commit.write(
                        options.job, job(spark, options.input, **job_kwargs)
                    )
    except (InputError, NothingWritten, SelectorError) as exc:
        print(f"{options.job}: {exc}", file=sys.stderr)
        return 1

    store = get_job_store(spark, options.output, options.job)
    summary = {
        "report": store.report,
        "outputs": {n: store.folders(n) for n in store.outputs},
    }
    print(json.dumps(summary, ensure_ascii=False, indent=1))
    result_df.show(_PREVIEW_ROWS, truncate=40)
    return 0


def build_job_kwargs(job: Callable, settings: dict[str, object]) -> dict[str, object]:
    """Validate settings such as {'top': 3, 'site.currency': '₽'} and convert them to job kwargs."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in ("spark", "data_dir", "out_dir")
    }
    flat_defaults: dict[str, object] = {}
    for name, default in defaults.items():
        members = vars(default) if is_dataclass(default) else {}
        flat_defaults |= {
            f"{name}.{member}": value for member, value in members.items()
        } or {name: default}

    job_kwargs = dict(defaults)
    for key, raw_value in settings.items():
        if key not in flat_defaults:
            raise ValueError(
                f"no setting {key}; this job has: {', '.join(flat_defaults) or 'none'}"
            )
        value = tuple(raw_value) if isinstance(raw_value, list) else raw_value
        expected_type = type(flat_defaults[key])
        if expected_type in _ACCEPTED_TYPES and not isinstance(
            value, _ACCEPTED_TYPES[expected_type]
        ):
            raise ValueError(
                f"{key} takes a value of type {expected_type.__name__}, like {flat_defaults[key]!r}"
            )
        name, _, member = key.partition(".")
        job_kwargs[name] = (
            replace(job_kwargs[name], **{member: value}) if member else value
        )
    return job_kwargs


def _load_settings(options: argparse.Namespace) -> dict[str, object]:
    settings: dict[str, object] = {}
    if options.site:
        site_overrides = json.loads(options.site.read_text(encoding="utf-8"))
        settings |= {f"site.{name}": value for name, value in site_overrides.items()}
    if options.fields:
        settings["fields"] = resolve_name(options.fields)
    for key, text in options.set:
        try:
            settings[key] = json.loads(text)
        except json.JSONDecodeError:
            settings[key] = text
    return settings


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = {name: JOBS[name].__doc__.splitlines()[0] for name in sorted(JOBS)}
    jobs_help = "\n".join(
        f"  {name}\n    {summary}" for name, summary in job_summaries.items()
    )
    parser = argparse.ArgumentParser(
        prog="placemill",
        description="Turn crawls of a business directory into catalogues, link lists and reports.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the folder that gets a store for each job"
    )
    parser.add_argument(
        "--site", type=Path, help="a JSON object that overrides the site's words"
    )
    parser.add_argument(
        "--fields", metavar="MODULE:NAME", help="a dict of declared fields"
    )
    parser.add_argument(
        "--set", help="a job setting, such as limits.max_pages=50", **key_value_kwargs
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    return parser
