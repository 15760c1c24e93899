"""Command-line interface: ``python -m nearshelf <command>``, or ``__main__.py`` via spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.time import utc_midnight
from nearshelf.jobs.backfill import backfill_months
from nearshelf.jobs.erasure import ErasableStore, erased_users
from nearshelf.jobs.incremental import ModelState, SimilarityState
from nearshelf.jobs.preferences import PreferenceTable
from nearshelf.jobs.publish import ServedRecommendations
from nearshelf.jobs.release import RELEASE_INPUTS, release_model
from nearshelf.jobs.text import (
    export_listings,
    listings_from_text,
    load_text,
    recommend_from_text,
)
from nearshelf.model import fit, load_model
from nearshelf.operators.filters import as_interactions, split_by_time
from nearshelf.operators.recommend import recommend_for_recent_users
from nearshelf.params import DEFAULT_PARAMS, ModelParams
from nearshelf.plans import discover_queries
from nearshelf.session import build_session
from nearshelf.sources.scratch import write_table
from nearshelf.sources.tables import read_table
from nearshelf.sources.text import BadLineError, check_files
from nearshelf.streaming.ingest import PreferenceUpsertStream, TextIngest
from nearshelf.streaming.job import StreamJob
from nearshelf.streaming.model import ItemCosines, ModelFromLines, UserProfiles
from nearshelf.streaming.serving import DailyHitCounter, RequestServingStream
from nearshelf.streaming.trending import TrendingItems

# Batch commands run immediately and return None; streaming commands return the job to start.
Command = Callable[[SparkSession, argparse.Namespace], StreamJob | None]

_PARAMETER_HELP = {
    "num_recommendations": "length of each user's list",
    "boolean_data": "score candidates by similarity alone",
    "min_item_rows": "rows an item needs",
    "min_user_prefs": "fewest positive rows of a user",
    "max_user_prefs": "most positive rows of a user",
    "max_neighbours": "length of each item's list",
    "profile_size": "a user's best rows that are kept",
    "min_cosine": "lowest cosine between neighbours",
}


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read feedback text files and write the neighbour and recommendation tables."""
    recommend_from_text(spark, args.input, args.output, args.params, args.strict)


def _run_listings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read feedback text files and write neighbours and recommendations as text listings."""
    listings_from_text(spark, args.input, args.output, args.params, args.strict)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a validation report for feedback text files, and fail if a strict load would fail."""
    report = write_table(check_files(spark, args.input), f"{args.output}/file_report")
    first_failure = report.filter(~F.col("passes")).orderBy("file_name").first()
    if first_failure is not None:
        raise BadLineError(
            f"{first_failure.file_name}: line {first_failure.first_bad_line_id} is bad"
        )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse feedback text files into a typed table and a quarantine table."""
    load_text(spark, args.input, args.output, args.strict)


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit on a Parquet table of interactions and save the model as a new version."""
    interactions = as_interactions(spark.read.parquet(args.input), *args.columns)
    fit(interactions, args.params).save(args.output)


def _run_rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute recommendations for recently active users in a Parquet log using a saved model."""
    interactions = spark.read.parquet(args.input)
    model = load_model(spark, args.model)
    _, recent = split_by_time(interactions, args.since, "arrived_at")
    recommendations = recommend_for_recent_users(
        interactions, recent, model.item_lists, model.params
    )
    write_table(recommendations, f"{args.output}/recommendations")


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a saved model as text listings."""
    export_listings(load_model(spark, args.input), args.output)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the serving table with a saved model by applying a change set."""
    ServedRecommendations(spark, args.output).publish(
        load_model(spark, args.input).recommendations
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update saved similarities from a numbered Parquet batch of interactions."""
    state = SimilarityState(spark, args.output, args.params)
    state.apply(args.batch, spark.read.parquet(args.input))


def _run_refresh_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update both model tables from a numbered Parquet batch of interactions."""
    ModelState(spark, args.output, args.params).apply(
        args.batch, spark.read.parquet(args.input)
    )


def _run_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model on all feedback in a directory of shop tables, then validate and publish it."""
    tables = (read_table(spark, args.input, name) for name in RELEASE_INPUTS)
    release_model(*tables, args.output, args.params)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing monthly neighbour tables from a Parquet table of interactions."""
    backfill_months(spark.read.parquet(args.input), args.output, args.params, args.redo)


def _run_seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed a preference table with the latest scores from a Parquet table of interactions."""
    PreferenceTable(spark, args.output).seed(spark.read.parquet(args.input))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of upserts and deletes into a preference table."""
    PreferenceTable(spark, args.output).merge(spark.read.parquet(args.input))


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a Parquet table of interactions and its model to a store that supports user erasure."""
    ErasableStore(spark, args.output).create(
        spark.read.parquet(args.input), args.params
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the erasure requests in a Parquet table of accounts to a store."""
    ErasableStore(spark, args.output).erase(
        erased_users(spark.read.parquet(args.input))
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of shop tables and write a new Parquet table."""
    discover_queries()[args.name](spark, args.input).write.parquet(args.output)


def _stream_lines(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Parse a stream of feedback lines into a typed table and a quarantine table."""
    return TextIngest(spark, args.output)


def _stream_preferences(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Merge a stream of upserts and deletes into a preference table."""
    return PreferenceUpsertStream(spark, args.output)


def _stream_profiles(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Update user profiles from a stream of interactions."""
    return UserProfiles(spark, args.output, args.params)


def _stream_cosines(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Update item similarities from a stream of interactions."""
    return ItemCosines(spark, args.output, args.params)


def _stream_model(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Update neighbours and recommendations from a stream of feedback text files."""
    return ModelFromLines(spark, args.output, args.params)


def _stream_trending(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Update the most liked items per one-week sliding window from a stream of interactions."""
    return TrendingItems(spark, args.output)


def _stream_answers(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Serve a stream of recommendation requests from a saved model."""
    return RequestServingStream(
        spark, args.output, load_model(spark, args.model).user_lists
    )


def _stream_hits(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Count daily hits: incoming likes that match a saved model's recommendations."""
    return DailyHitCounter(
        spark, args.output, load_model(spark, args.model).user_lists, args.since
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="nearshelf", description="Item-to-item recommender jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_sets: Callable[..., None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(
            run=handler, fits=_add_model_options in option_sets, text=False
        )
        command.add_argument("--input", required=True, help="file or folder to read")
        command.add_argument("--output", required=True, help="folder to write to")
        for add_options in option_sets:
            add_options(command)
        return command

    add_command("recommend", _run_recommend, _add_text_options, _add_model_options)
    add_command("listings", _run_listings, _add_text_options, _add_model_options)
    add_command("validate", _run_validate)
    add_command("load", _run_load, _add_text_options)
    add_command("fit", _run_fit, _add_column_options, _add_model_options)
    add_command("rescore", _run_rescore, _add_serving_options).add_argument(
        "--since",
        type=_parse_utc_date,
        required=True,
        help="first UTC day of the recent arrivals",
    )
    add_command("export", _run_export)
    add_command("publish", _run_publish)
    add_command("release", _run_release, _add_model_options)
    add_command("refresh", _run_refresh, _add_model_options, _add_batch_options)
    add_command(
        "refresh-model", _run_refresh_model, _add_model_options, _add_batch_options
    )
    add_command("backfill", _run_backfill, _add_model_options).add_argument(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        default=[],
        help="months, by their first day",
    )
    add_command("seed", _run_seed)
    add_command("merge", _merge)
    add_command("store", _store, _add_model_options)
    add_command("erase", _run_erase)
    add_command("query", _run_query).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_command("stream-lines", _stream_lines, _add_stream_options).add_argument(
        "--text", action="store_true", help="watch for plain text files, not Parquet"
    )
    add_command(
        "stream-model", _stream_model, _add_stream_options, _add_model_options
    ).set_defaults(text=True)
    add_command("stream-preferences", _stream_preferences, _add_stream_options)
    add_command(
        "stream-profiles", _stream_profiles, _add_stream_options, _add_model_options
    )
    add_command(
        "stream-cosines", _stream_cosines, _add_stream_options, _add_model_options
    )
    add_command("stream-trending", _stream_trending, _add_stream_options)
    add_command(
        "stream-answers", _stream_answers, _add_stream_options, _add_serving_options
    )
    add_command(
        "stream-hits", _stream_hits, _add_stream_options, _add_serving_options
    ).add_argument(
        "--since", type=_parse_utc_date, required=True, help="first UTC day of service"
    )
    return parser


def _parse_utc_date(text: str) -> datetime:
    day = date.fromisoformat(text)
    return utc_midnight(day.year, day.month, day.day)


def _add_text_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--strict", action="store_true", help="fail on any bad line")


def _add_batch_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--batch", type=int, required=True, help="number of the batch, from 1"
    )


def _add_column_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--columns",
        nargs=3,
        metavar=("USER", "ITEM", "SCORE"),
        default=["user_id", "item_id", "score"],
        help="the columns to fit on (user_id item_id score)",
    )


def _add_model_options(command: argparse.ArgumentParser) -> None:
    for name, help_text in _PARAMETER_HELP.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_PARAMS, name)
        if isinstance(default, bool):
            command.add_argument(flag, action="store_true", help=help_text)
        else:
            command.add_argument(
                flag,
                type=type(default),
                default=default,
                help=f"{help_text} ({default})",
            )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )


def _add_serving_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--model", required=True, help="folder of a saved model")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Parameters are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.fits:
        param_values = {
            field.name: getattr(args, field.name) for field in fields(ModelParams)
        }
        try:
            args.params = ModelParams(**param_values)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nearshelf").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"nearshelf {args.command}"
    )
    try:
        job = args.run(spark, args)
    except (BadLineError, FileExistsError) as error:
        print(f"nearshelf: {error}", file=sys.stderr)
        return 1
    if job is not None:
        trigger = {"processingTime": args.every} if args.every else {}
        job.watch(args.input, as_text=args.text, **trigger).awaitTermination()
    return 0
