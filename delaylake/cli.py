"""Command-line interface: ``python -m delaylake COMMAND FOLDER ...``."""

from __future__ import annotations

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from delaylake.functions.text import hashed_word_vector
from delaylake.operators.embeddings import Embedder
from delaylake.operators.enrichment import Enricher
from delaylake.operators.search import DEFAULT_TOP_K
from delaylake.plans import bronze, gold, models, silver, text_models
from delaylake.plans.full_run import run_all
from delaylake.queries import (
    delays,
    loading,
    merges,
    notices,
    ports,
    predictions,
    replays,
    typed,
    vessels,
)
from delaylake.schemas import LOOKUPS
from delaylake.session import build_session
from delaylake.sources.datasets import Archive, LakeDataset
from delaylake.storage.lake import RAW_SCHEMAS, Lake
from delaylake.streaming import analysis, task_chain
from delaylake.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    TRIGGER_ONCE,
    await_all,
)
from delaylake.streaming.jobs import STREAMS, StreamSettings

Command = Callable[[Lake, Namespace], DataFrame | None]

QUERIES = {
    name: function
    for module in (
        delays,
        loading,
        merges,
        notices,
        ports,
        predictions,
        replays,
        typed,
        vessels,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SUMMARIES = {
    "vector-index": gold.publish_vector_index,
    "topics": lambda dataset, lake: models.discover_topics(
        dataset.notice_vectors(), lake
    ),
    "sea-areas": gold.publish_sea_area_days,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("delaylake").setLevel(logging.INFO)
    lake = Lake(build_session(), args.folder)
    if args.command not in (_setup, _run, _load, _query) and not lake.exists():
        raise SystemExit(f"there is no lake at {args.folder}; create one with 'setup'")
    result_df = args.command(lake, args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=100)


def _setup(lake: Lake, args: Namespace) -> None:
    """Create the layers and tables, and copy in the raw and lookup tables of an archive."""
    lake.create()
    if args.archive:
        archive = Archive(lake.spark, args.archive)
        bronze.import_raw_tables(archive, lake, filter(archive.has, RAW_SCHEMAS))
        bronze.import_lookups(archive, lake, filter(archive.has, LOOKUPS))
    bronze.seed_keyword_terms(lake)
    if args.sql_prefix is not None:
        lake.name_tables(args.sql_prefix)


def _run(lake: Lake, args: Namespace) -> None:
    """Load new files and rebuild everything up to the model's scores."""
    run_all(
        lake,
        args.landing,
        args.as_of,
        _build_enricher(lake, args),
        _build_embedder(lake, args),
    )


def _load(lake: Lake, args: Namespace) -> DataFrame:
    """Load the new files of a landing folder into the raw tables."""
    return bronze.load_and_report(lake.spark, args.landing, args.folder)


def _type(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild the typed positions, schedules and weather."""
    return silver.rebuild_typed_tables(LakeDataset(lake), lake, args.strict)


def _check(lake: Lake, _: Namespace) -> DataFrame:
    """Validate the typed tables; the exit status is 1 if a check fails."""
    report = silver.check_typed_tables(LakeDataset(lake))
    if not report.passed:
        raise SystemExit("\n".join([*report.faults, *report.missing_keys]))
    return report.columns


def _enrich(lake: Lake, args: Namespace) -> None:
    """Enrich the notices by cue terms, or with a language model."""
    silver.rebuild_enriched_notices(
        LakeDataset(lake), lake, _build_enricher(lake, args)
    )


def _embed(lake: Lake, args: Namespace) -> None:
    """Embed the notices by hashed words, or with an embedding model."""
    silver.rebuild_embeddings(LakeDataset(lake), lake, _build_embedder(lake, args))


def _search(lake: Lake, args: Namespace) -> DataFrame:
    """Find the notices most similar to a text."""
    return silver.search_notices(
        lake, args.text, args.hits, _build_embedder(lake, args)
    )


def _analyse(lake: Lake, _: Namespace) -> None:
    """Rebuild the voyage delay analysis."""
    gold.publish_analysis(LakeDataset(lake), lake)


def _predict(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild the features, train the delay model and score the upcoming voyages."""
    gold.publish_features(LakeDataset(lake), lake, args.as_of)
    if not args.keep_model:
        models.train_delay_model(lake)
    return models.publish_scores(lake)


def _watchlist(lake: Lake, args: Namespace) -> DataFrame:
    """Train a model on known outcomes and list the voyages still to arrive."""
    models.publish_watchlist(LakeDataset(lake), lake, args.as_of)
    return lake.gold.watchlist.read()


def _publish(lake: Lake, args: Namespace) -> None:
    """Rebuild the vector index, the topic centres or the daily summaries of the sea areas."""
    SUMMARIES[args.name](LakeDataset(lake), lake)


def _refresh(lake: Lake, args: Namespace) -> None:
    """Bring the analysis up to date from new raw rows only."""
    enricher = _build_enricher(lake, args)
    embedder = _build_embedder(lake, args)
    if args.follow is TRIGGER_ONCE:
        analysis.refresh(lake, enricher, embedder)
    else:
        analysis.keep_fresh(
            lake, enricher, _register_shutdown_handler(), args.follow, embedder
        )


def _tasks(lake: Lake, args: Namespace) -> DataFrame:
    """Run the task chain: flatten positions, enrich notices, refresh the analysis."""
    enricher = _build_enricher(lake, args)
    embedder = _build_embedder(lake, args)
    if args.follow is TRIGGER_ONCE:
        task_chain.run_cycle(lake, enricher, embedder)
    else:
        task_chain.run_cycles(
            lake, enricher, _register_shutdown_handler(), args.follow, embedder
        )
    return lake.state.task_log.read().orderBy("cycle", ascending=False)


def _stream(lake: Lake, args: Namespace) -> None:
    """Run one of the streaming jobs."""
    await_all(
        STREAMS[args.name](
            lake,
            StreamSettings(
                args.follow, _build_enricher(lake, args), _build_embedder(lake, args)
            ),
        )
    )


def _query(lake: Lake, args: Namespace) -> DataFrame:
    """Answer a ready-made query from a lake or an archive."""
    query = QUERIES[args.name]
    parameters = list(inspect.signature(query).parameters.values())[2:]
    if args.value is None:
        return query(lake.spark, args.folder)
    if not parameters:
        raise SystemExit(f"{args.name} takes no parameter")
    return query(
        lake.spark, args.folder, _parse_parameter_value(parameters[0], args.value)
    )


def _sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run a statement on the lake's tables, which get their SQL names first if the catalog lacks them."""
    prefix = lake.sql_names.prefix
    if prefix is None or not lake.spark.catalog.tableExists(
        f"`{prefix}gold`.delay_training_data"
    ):
        lake.name_tables(prefix or "")
    return lake.spark.sql(args.statement)


def _compact(lake: Lake, _: Namespace) -> None:
    """Rewrite the analysis in one piece, if refreshes have added half its size. Run it between two refreshes."""
    print("compacted" if lake.gold.analysis.compact_if_due() else "not due")


def _superseded(lake: Lake, _: Namespace) -> None:
    """List the folders of replaced table and model versions, which are safe to expire."""
    print(*lake.superseded(), sep="\n")


def _build_enricher(lake: Lake, args: Namespace) -> Enricher:
    if args.language_model:
        return text_models.build_cached_enricher(lake, args.language_model())
    return LakeDataset(lake).cue_term_enricher()


def _build_embedder(lake: Lake, args: Namespace) -> Embedder:
    return (
        text_models.build_cached_embedder(lake, args.embedding_model())
        if args.embedding_model
        else hashed_word_vector
    )


def _parse_parameter_value(parameter: inspect.Parameter, raw_value: str) -> object:
    if parameter.name.endswith("model"):
        return resolve_name(raw_value)()
    if isinstance(parameter.default, datetime):
        return datetime.fromisoformat(raw_value)
    if isinstance(parameter.default, bool):
        return raw_value.lower() == "true"
    return raw_value.split(",") if isinstance(parameter.default, tuple) else raw_value


def _register_shutdown_handler() -> threading.Event:
    stop_event = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    return stop_event


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="delaylake", description="Explain and predict why ships arrive late."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *extra_args: ArgumentParser) -> None:
        common_args = (
            _shared_argument("folder", help="root folder of the lake"),
            _shared_argument(
                "--output", help="new folder for the whole result, as Parquet"
            ),
            _shared_argument(
                "--rows", type=int, default=20, help="rows to show otherwise"
            ),
        )
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparsers.add_parser(
            name, parents=[*common_args, *extra_args], **help_kwargs
        ).set_defaults(command=command)

    landing = _shared_argument(
        "landing", help="the folder in which senders drop their files"
    )
    as_of = _shared_argument(
        "--as-of", type=datetime.fromisoformat, help="default: now"
    )
    model_args = language_model, embedding_model = [
        _shared_argument(
            f"--{kind}-model",
            type=resolve_name,
            metavar="MODULE:FACTORY",
            help=f"your own {kind} model",
        )
        for kind in ("language", "embedding")
    ]
    sql_prefix = _shared_argument(
        "--sql-prefix",
        nargs="?",
        const="",
        help="keep SQL names, as <prefix>gold.<table>",
    )
    trigger_interval = _follow_argument(DEFAULT_TRIGGER_INTERVAL, "period")

    add_command(
        "setup",
        _setup,
        _shared_argument("--archive", help="folder with one <table>.parquet per table"),
        sql_prefix,
    )
    add_command("run", _run, landing, as_of, *model_args)
    add_command("load", _load, landing)
    add_command(
        "type",
        _type,
        _shared_argument("--strict", action="store_true", help="stop at a bad value"),
    )
    add_command("check", _check)
    add_command("enrich", _enrich, language_model)
    add_command("embed", _embed, embedding_model)
    add_command(
        "search",
        _search,
        _shared_argument("text"),
        _shared_argument("--hits", type=int, default=DEFAULT_TOP_K),
        embedding_model,
    )
    add_command("analyse", _analyse)
    add_command(
        "predict",
        _predict,
        as_of,
        _shared_argument("--keep-model", action="store_true", help="do not train"),
    )
    add_command("watchlist", _watchlist, as_of)
    add_command("publish", _publish, _shared_argument("name", choices=SUMMARIES))
    add_command(
        "refresh",
        _refresh,
        _follow_argument(analysis.DEFAULT_TARGET_LAG, "target lag"),
        *model_args,
    )
    add_command("tasks", _tasks, trigger_interval, *model_args)
    add_command(
        "stream",
        _stream,
        _shared_argument("name", choices=STREAMS),
        trigger_interval,
        *model_args,
    )
    add_command(
        "query",
        _query,
        _shared_argument(
            "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
        ),
        _shared_argument(
            "value",
            nargs="?",
            help="the query's date, text, voyage id, months or model",
        ),
    )
    add_command("sql", _sql, _shared_argument("statement"))
    add_command("compact", _compact)
    add_command("superseded", _superseded)
    return parser


def _shared_argument(name: str, **options) -> ArgumentParser:
    """Wrap an argument in a parent parser so that multiple subcommands can reuse it."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(name, **options)
    return parent_parser


def _follow_argument(default: timedelta, interval_label: str) -> ArgumentParser:
    return _shared_argument(
        "--follow",
        nargs="?",
        const=default,
        default=TRIGGER_ONCE,
        type=lambda minutes: timedelta(minutes=float(minutes)),
        metavar="MINUTES",
        help=f"keep running with this {interval_label} (default {default})",
    )
