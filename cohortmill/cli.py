"""Command-line interface: `python -m cohortmill list | describe | run | study | label | load`."""

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Sequence

from cohortmill.jobs import get_job_registry
from cohortmill.plans.deliveries import label_delivery
from cohortmill.plans.ingest import load_any_csv
from cohortmill.plans.settings import (
    COMMON_DATE_FORMATS,
    DEFAULTS,
    GUIDED,
    SEED,
    StudyConfig,
)
from cohortmill.plans.study import run_guided_study, run_study
from cohortmill.session import build_session
from cohortmill.sources.dialects import ORDINARY
from cohortmill.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_fn in get_job_registry().items():
        print(f"{name:28}{inspect.getdoc(job_fn).splitlines()[0]}")


def _describe_job(args: argparse.Namespace) -> None:
    print(inspect.getdoc(get_job_registry()[args.job]))


def _run_job(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    job_fn = get_job_registry()[args.job]
    job_params = inspect.signature(job_fn).parameters
    options = {
        name: getattr(args, name)
        for name in ("out_dir", "seed", "keep_model", "horizon")
        if name in job_params
    }
    print(
        Workspace(spark, args.out_dir).write_files(
            "result", job_fn(spark, args.data_dir, **options)
        )
    )


def _run_study(args: argparse.Namespace) -> None:
    overrides = {
        name: value
        for name in vars(DEFAULTS)
        if (value := getattr(args, name)) is not None
    }
    config = dataclasses.replace(GUIDED if args.guided else DEFAULTS, **overrides)
    spark = build_session(args.master)
    by_header = args.by_header or bool(args.id_column)
    if args.guided:
        run_guided_study(spark, args.csv_dir, args.out_dir, args.seed, config)
    else:
        run_study(
            spark,
            args.csv_dir,
            args.out_dir,
            args.seed,
            config,
            by_header,
            args.id_column,
        )
    print(Workspace(spark, args.out_dir).location("labels"))


def _label(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    label_delivery(spark, args.study_dir, args.csv_dir, args.out_dir, args.date_formats)
    print(Workspace(spark, args.out_dir).location("labels"))


def _load_records(args: argparse.Namespace) -> None:
    separator = "\t" if args.separator == "tab" else args.separator
    dialect = dataclasses.replace(
        ORDINARY, separator=separator, pads_short_records=args.pad_short
    )
    workspace = Workspace(build_session(args.master), args.out_dir)
    load_any_csv(args.csv_dir, workspace, args.as_text, dialect)
    print(workspace.location("records"))


def _split_comma_list(listed: str) -> tuple[str, ...]:
    """Split on commas, except those followed by a space, as in the date pattern `MMM d, yyyy`."""
    return tuple(re.split(",(?! )", listed)) if listed else ()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortmill", description="Donor segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs, "name every job and say what it is for")
    describe = add_command(
        "describe", _describe_job, "say what one job returns and writes"
    )
    run = add_command(
        "run", _run_job, "run one job and print the folder that holds its result"
    )
    study = add_command(
        "study",
        _run_study,
        "run the whole study and print the folder that holds the labels",
    )
    label = add_command(
        "label",
        _label,
        "label wide CSV files with an earlier study, and print the labels' folder",
    )
    load = add_command(
        "load",
        _load_records,
        "turn any CSV files into one typed table, and print its folder",
    )

    for command in (describe, run):
        command.add_argument(
            "job",
            choices=list(get_job_registry()),
            metavar="job",
            help="a name from the list",
        )
    run.add_argument(
        "data_dir", help="folder with the input tables, each as <name>.parquet"
    )
    run.add_argument(
        "--keep-model",
        action="store_true",
        help="let a stream go on although the master has changed",
    )
    run.add_argument(
        "--horizon",
        help="let a stream forget update ids after this long, such as '2 days'",
    )
    label.add_argument("study_dir", help="output folder of the study")
    for command in (study, label, load):
        command.add_argument("csv_dir", help="folder with the CSV files")
    label.add_argument(
        "--date-formats",
        type=_split_comma_list,
        default=COMMON_DATE_FORMATS,
        metavar="A,B",
        help="tried by file",
    )
    load.add_argument(
        "--as-text",
        type=_split_comma_list,
        default=(),
        metavar="A,B",
        help="columns that are never numbers",
    )
    load.add_argument(
        "--separator", default=",", help="the character between the fields, or 'tab'"
    )
    load.add_argument(
        "--pad-short",
        action="store_true",
        help="take the fields that a short record lacks as missing",
    )
    study.add_argument(
        "--by-header",
        action="store_true",
        help="find the study columns by name, in any layout",
    )
    study.add_argument(
        "--id-column", help="the header's name for the donor id; implies --by-header"
    )
    study.add_argument(
        "--guided",
        action="store_true",
        help="read wide files without ids; the data choose features and date formats",
    )
    for field in dataclasses.fields(StudyConfig):
        flag = "--" + field.name.replace("_", "-")
        if isinstance(field.default, tuple):
            study.add_argument(
                flag,
                type=_split_comma_list,
                metavar="A,B",
                help=f"default: {','.join(field.default)}",
            )
        else:
            study.add_argument(
                flag, type=field.type, metavar="N", help=f"default: {field.default}"
            )
    for command in (run, study):
        command.add_argument(
            "--seed",
            type=int,
            default=SEED,
            help="seed of the random starts (default: %(default)s)",
        )
    for command in (run, study, label, load):
        command.add_argument(
            "out_dir", help="folder for the written tables; give the same one to resume"
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
    return parser
