"""Run a job: ``python -m logvigil <job> <source> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from datetime import date
from typing import get_args

from logvigil.catalog import Job, discover_jobs
from logvigil.session import build_session, tune_shuffle_partitions
from logvigil.sources import files
from logvigil.sources.tables import KAFKA_SCHEME
from logvigil.streaming.runs import StreamRun


def _options(job: Job) -> Iterator[inspect.Parameter]:
    """Yield a job's keyword-only parameters, including those it forwards to ``StreamRun``."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            yield parameter
        elif parameter.kind is parameter.VAR_KEYWORD:
            yield from _options(StreamRun)


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    option_type = (get_args(option.annotation) or [option.annotation])[0]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_required = option.default is option.empty
    default = None if is_required else option.default
    parser.add_argument(
        flag,
        type=date.fromisoformat if option_type is date else option_type,
        required=is_required,
        default=default,
        help=None if default is None else f"default: {default}",
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("source", help="a data folder, or the job's main input itself")
    common.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    common.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="else print so many"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--conf", metavar="NAME=VALUE", type=_parse_setting, action="append", default=[]
    )

    parser = argparse.ArgumentParser(
        prog="logvigil", description="Find anomalies in access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for option in _options(job):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("logvigil").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    options = {option.name: getattr(args, option.name) for option in _options(args.job)}
    # Skip size-based tuning for streaming jobs (micro-batched) and Kafka (topic size is unknown).
    if "live" not in options and not args.source.startswith(KAFKA_SCHEME):
        tune_shuffle_partitions(spark, files.total_size(spark, args.source))
    try:
        result_df = args.job(spark, args.source, **options)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"logvigil: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
