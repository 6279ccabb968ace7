"""Clean vessel position reports from the command line: ``python -m wakeline INPUT OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import get_args

from wakeline.plans.run import CsvFile, DropFolder, run_cleaning
from wakeline.session import build_session
from wakeline.settings import (
    DEFAULT_ROLES,
    DEFAULT_SETTINGS,
    CleaningSettings,
    Metric,
    Roles,
    Scope,
    SpeedUnit,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline",
        description="Clean vessel position reports and write them as CSV in time order.",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument("input", help="a file or a folder of files")
    parser.add_argument(
        "output", help="the folder that gets a new version of the results"
    )
    parser.add_argument(
        "--format",
        choices=("csv", "drops", "parquet"),
        default="csv",
        help="drops are CSV files with differing headers, whose bad lines are quarantined",
    )
    parser.add_argument(
        "--repair", action="store_true", help="keep rejected reports, repositioned"
    )
    parser.add_argument(
        "--no-fill", action="store_true", help="in a repair run, leave them blank"
    )
    parser.add_argument(
        "--counts", action="store_true", help="show what each stage removes"
    )
    parser.add_argument(
        "--statistics", action="store_true", help="write before-and-after tables"
    )

    columns_group = parser.add_argument_group("input columns")
    for role, column_name in asdict(DEFAULT_ROLES).items():
        columns_group.add_argument(
            f"--{role.replace('_', '-')}",
            default=column_name,
            help=f"the column for {role}",
        )

    reader_group = parser.add_argument_group("reading")
    time_format_group = reader_group.add_mutually_exclusive_group()
    time_format_group.add_argument(
        "--time-format", help="the one pattern of dates, such as d/M/yyyy H:mm"
    )
    time_format_group.add_argument(
        "--time-formats",
        nargs="+",
        default=[],
        metavar="FORMAT",
        help="patterns to try in order, after whole epoch seconds and before the default forms; "
        "free and free_day_first stand for all everyday spellings",
    )
    reader_group.add_argument(
        "--abs-epoch", action="store_true", help="mirror dates before 1970"
    )
    reader_group.add_argument(
        "--recover", action="store_true", help="quarantine unclosed quotes"
    )
    reader_group.add_argument(
        "--schema", help="types of CSV columns, such as 'sog float, cog int'"
    )
    reader_group.add_argument(
        "--csv-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as 'sep=;'",
    )

    settings_group = parser.add_argument_group("settings")
    settings_group.add_argument(
        "--min-rows", type=int, help="a vessel needs more rows than this"
    )
    settings_group.add_argument(
        "--min-rows-scope", choices=get_args(Scope), help="or a leg at least so many"
    )
    settings_group.add_argument(
        "--max-rows", type=int, help="cut legs into pieces of this many rows"
    )
    settings_group.add_argument("--max-speed", type=float, help="drop faster reports")
    settings_group.add_argument("--min-speed", type=float, help="drop slower reports")
    settings_group.add_argument(
        "--speed-unit", choices=get_args(SpeedUnit), help="of those two limits"
    )
    settings_group.add_argument(
        "--leg-gap", type=float, help="a longer silence, in seconds, ends a leg"
    )
    settings_group.add_argument(
        "--metric", choices=get_args(Metric), help="how steps are measured"
    )
    settings_group.add_argument(
        "--project", action=argparse.BooleanOptionalAction, help="input is degrees"
    )
    parser.set_defaults(**asdict(DEFAULT_SETTINGS))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the cleaning pipeline and print the output folder."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    csv_options = dict(option.partition("=")[::2] for option in args.csv_option)
    csv_reader = partial(
        CsvFile, options=csv_options, schema=args.schema, recover=args.recover
    )
    readers = {"csv": csv_reader, "drops": DropFolder, "parquet": spark.read.parquet}
    run = run_cleaning(
        readers[args.format](args.input),
        args.output,
        roles=Roles(**{role: getattr(args, role) for role in asdict(DEFAULT_ROLES)}),
        settings=CleaningSettings(
            **{name: getattr(args, name) for name in asdict(DEFAULT_SETTINGS)}
        ),
        repair=args.repair,
        fill=not args.no_fill,
        counts=args.counts,
        statistics=args.statistics,
        time_format=args.time_format,
        time_formats=args.time_formats,
        abs_epoch=args.abs_epoch,
    )
    if args.counts:
        spark.read.parquet(f"{run.folder}/stage_counts").orderBy("stage_no").show()
    print(run.folder)


if __name__ == "__main__":
    main()
