"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pergola.jobs import (
    cleanup,
    cycles,
    flower_features,
    flower_model,
    wine_backfill,
    wine_daily,
    wine_inference,
    wine_ingest,
    wine_training,
    wine_tuning,
)
from pergola.jobs.definitions import (
    FLOWER_MODEL_NAME,
    WINE_FEATURES,
    WINE_LABELLER,
    WINE_PREDICTOR,
)
from pergola.jobs.holdout import CLASSIFICATION_REPORT
from pergola.models.training import MAX_TRAINING_ROWS
from pergola.operators.evaluation import pivot_confusion_matrix
from pergola.operators.expectations import ValidationError
from pergola.plans import (
    daily,
    exploration,
    monitoring,
    neighbours,
    preparation,
    storage,
    streams,
    training,
    validation,
)
from pergola.session import build_session
from pergola.sources.tables import SCHEMAS, read_with_schema
from pergola.store import ConcurrentWriteError, FeatureStore, NotFoundError
from pergola.streaming import features, scoring, summaries
from pergola.streaming.feeds import Feed

_QUERY_MODULES = (
    exploration,
    preparation,
    storage,
    validation,
    training,
    neighbours,
    daily,
    monitoring,
    streams,
)

# Maps each stream name to its job and the input table that defines its schema.
_STREAMS = {
    "wine-arrivals": (features.add_wine_arrivals, "wine_arrivals"),
    "wine-writes": (features.apply_wine_writes, "wine_feature_writes"),
    "wine-scores": (scoring.score_wine_writes, "wine_feature_writes"),
    "wine-confusion": (summaries.count_confusion, "wine_prediction_log"),
    "wine-statistics": (summaries.track_statistics, "wine_arrivals"),
    "flower-arrivals": (features.add_flower_arrivals, "flower_arrivals"),
    "flower-scores": (scoring.score_flower_arrivals, "flower_arrivals"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error message on store or validation errors."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pergola").setLevel(logging.INFO)
    spark = build_session(f"pergola {options.command}")
    try:
        if options.command == "query":
            _run_named_query(spark, options)
        else:
            options.run(FeatureStore(spark, options.store), options)
    except (
        ConcurrentWriteError,
        NotFoundError,
        ValidationError,
        wine_backfill.ChangedHistoryError,
    ) as error:
        raise SystemExit(f"pergola {options.command}: {error}") from None


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "pergola",
        description="Feature, training, scoring and monitoring jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(
        name: str, handler: Callable[[FeatureStore, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in ("store", *path_args):
            command.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return command

    backfill = add_job("wine-backfill", _wine_backfill, "history")
    backfill.add_argument(
        "--approximate",
        action="store_true",
        help="take fences and cut points from sketches",
    )
    backfill.add_argument(
        "--guard",
        action="store_true",
        help="refuse later writes outside the bins now stored",
    )
    for command in (backfill, add_job("flower-backfill", _flower_backfill, "history")):
        command.add_argument(
            "--csv",
            action="store_true",
            help="the history is headed CSV files, not Parquet",
        )

    add_job("wine-ingest", _wine_ingest, "lines")
    train = add_job("wine-train", _wine_train)
    train.add_argument(
        "--tuned",
        action="store_true",
        help="use the best settings that wine-tune has saved",
    )
    train.add_argument(
        "--max-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        metavar="N",
        help="fit on at most N rows",
    )
    add_job("wine-tune", _wine_tune).add_argument(
        "subject", choices=["forest", "boosting", "neighbours", "choice"]
    )
    add_job("flower-train", _flower_train)

    for command in (
        add_job("wine-daily", _wine_daily),
        add_job("flower-daily", _flower_daily),
    ):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--arrivals", metavar="PATH")
        source.add_argument(
            "--random", type=int, metavar="N", help="draw N random rows instead"
        )
        command.add_argument(
            "--seed",
            type=int,
            default=int(f"{datetime.now(UTC):%Y%m%d}"),
            help="default: the date",
        )

    add_job("wine-score", _wine_score)
    add_job("wine-answer", _wine_answer, "requests", "output")
    flower_score = add_job("flower-score", _flower_score)
    flower_score.add_argument(
        "--arrivals",
        metavar="PATH",
        help="default: the flowers stored since the backfill",
    )
    for command in (
        flower_score,
        add_job("flower-answer", _flower_answer, "requests", "output"),
    ):
        command.add_argument("--model-version", type=int, help="default: the highest")
    add_job("wine-cycle", _wine_cycle, "history", "arrivals")
    add_job("flower-cycle", _flower_cycle, "history", "arrivals")
    add_job("monitor", _monitor).add_argument("subject", choices=["wine", "flower"])
    add_job("cleanup", _cleanup).add_argument(
        "--keep", type=int, metavar="N", help="instead, keep only the N newest"
    )
    add_job("compact", _compact)
    add_job("inventory", _inventory)

    stream = add_job("stream", _stream, "input")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--files-per-batch", type=int, metavar="N")
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, for example every "1 minute"'
    )
    stream.add_argument(
        "--model-version", type=int, help="for flower-scores; default: the highest"
    )

    query = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, metavar="PATH")
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write Parquet to this new folder instead of printing",
    )
    return parser


def _run_named_query(spark: SparkSession, options: Namespace) -> None:
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50)


def _wine_backfill(store: FeatureStore, options: Namespace) -> None:
    """Build the wine samples and feature tables from raw historical data."""
    if options.csv:
        history = wine_backfill.read_history_csv(store, options.history)
    else:
        history = read_with_schema(store.spark, options.history, "wine_assays")
    wine_backfill.run(store, history, exact=not options.approximate)
    if options.guard:
        table = store.table(WINE_FEATURES.name, WINE_FEATURES.version)
        wine_backfill.attach_bin_range_rules(table, table.read())


def _flower_backfill(store: FeatureStore, options: Namespace) -> None:
    """Build the flower table from historical data and attach its range validation rules."""
    if options.csv:
        history = flower_features.read_history_csv(store, options.history)
    else:
        history = read_with_schema(store.spark, options.history, "flower_history")
    flower_features.backfill(store, history)


def _wine_ingest(store: FeatureStore, options: Namespace) -> None:
    """Ingest a table of raw CSV lines and quarantine the malformed ones."""
    wine_ingest.run(
        store, read_with_schema(store.spark, options.lines, "wine_csv_lines")
    )


def _wine_train(store: FeatureStore, options: Namespace) -> None:
    """Train, evaluate and register the wine predictor and labeller."""
    model_specs = [WINE_PREDICTOR, WINE_LABELLER]
    if options.tuned:
        model_specs = [
            wine_tuning.with_best_setting(store, spec) for spec in model_specs
        ]
    wine_training.run(store, model_specs, options.max_rows)
    for spec in model_specs:
        title = f"{spec.name}: {spec.learner}"
        _show(
            title,
            store.models.load(spec.name, spec.version).report(CLASSIFICATION_REPORT),
        )


def _wine_tune(store: FeatureStore, options: Namespace) -> None:
    """Tune one wine model's hyperparameters, or compare the three models."""
    wines_df = wine_tuning.stored_wines(store)
    searches = {
        "forest": lambda: wine_tuning.search_settings(store, wines_df, WINE_LABELLER),
        "boosting": lambda: wine_tuning.search_settings(
            store, wines_df, WINE_PREDICTOR
        ),
        "neighbours": lambda: wine_tuning.sweep_neighbours(wines_df),
        "choice": lambda: wine_tuning.compare_models(wines_df),
    }
    _show(f"Accuracy: {options.subject}", searches[options.subject]())


def _flower_train(store: FeatureStore, options: Namespace) -> None:
    """Train, evaluate and register the next version of the flower classifier."""
    flower_model.train(store)
    registered_model = store.models.load(FLOWER_MODEL_NAME)
    _show(
        f"{FLOWER_MODEL_NAME}, version {registered_model.version}",
        registered_model.report(CLASSIFICATION_REPORT),
    )


def _wine_daily(store: FeatureStore, options: Namespace) -> None:
    """Bin new wines, assign their keys and labels, and store them."""
    if options.arrivals:
        wine_daily.run(
            store, read_with_schema(store.spark, options.arrivals, "wine_arrivals")
        )
    else:
        wine_daily.run_synthetic(store, options.random, options.seed)


def _flower_daily(store: FeatureStore, options: Namespace) -> None:
    """Validate and store new flowers."""
    if options.arrivals:
        batch_results = flower_features.upsert_valid_batches(
            store, read_with_schema(store.spark, options.arrivals, "flower_arrivals")
        )
        _show("Rejected batches", batch_results.filter("NOT accepted"))
    else:
        flower_features.upsert_synthetic(store, options.random, options.seed)


def _wine_score(store: FeatureStore, options: Namespace) -> None:
    """Score the stored wines, append to the prediction log and refresh the monitoring reports."""
    wine_inference.run(store)


def _wine_answer(store: FeatureStore, options: Namespace) -> None:
    """Predict the quality of unbinned wines and write the predictions to a new directory."""
    requests = read_with_schema(store.spark, options.requests, "wine_arrivals")
    wine_inference.answer_requests(store, requests, keep=["arrival_id"]).write.parquet(
        options.output
    )


def _flower_score(store: FeatureStore, options: Namespace) -> None:
    """Classify new flowers, append to the prediction log and refresh the monitoring reports."""
    if options.arrivals:
        incoming_df = read_with_schema(store.spark, options.arrivals, "flower_arrivals")
        flower_model.score_new_records(store, incoming_df, options.model_version)
    else:
        flower_model.score_stored(store, options.model_version)


def _flower_answer(store: FeatureStore, options: Namespace) -> None:
    """Predict the variety of complete flower records and write the predictions to a new directory."""
    requests = read_with_schema(
        store.spark, options.requests, "flower_arrivals"
    ).dropDuplicates(["arrival_id"])
    predictions = store.models.load(
        FLOWER_MODEL_NAME, options.model_version
    ).model.predict(requests)
    predictions.select("arrival_id", "prediction").write.parquet(options.output)


def _wine_cycle(store: FeatureStore, options: Namespace) -> None:
    """Run all wine jobs in order, resuming where an earlier run stopped."""
    history = read_with_schema(store.spark, options.history, "wine_assays")
    cycles.run_wine_cycle(
        store, history, read_with_schema(store.spark, options.arrivals, "wine_arrivals")
    )


def _flower_cycle(store: FeatureStore, options: Namespace) -> None:
    """Run all flower jobs in order, resuming where an earlier run stopped."""
    history = read_with_schema(store.spark, options.history, "flower_history")
    cycles.run_flower_cycle(
        store,
        history,
        read_with_schema(store.spark, options.arrivals, "flower_arrivals"),
    )


def _monitor(store: FeatureStore, options: Namespace) -> None:
    """Show the latest prediction, recent predictions and the confusion matrix."""
    _show("Newest prediction", store.report(f"{options.subject}_newest"))
    _show("Recent predictions", store.report(f"{options.subject}_recent"))
    matrix = store.report(f"{options.subject}_confusion")
    if placeholder_row := matrix.filter("n IS NULL").first():
        print(
            f"No confusion matrix: the log holds {placeholder_row.n_predicted_classes} different predictions."
        )
    else:
        _show("Confusion matrix", pivot_confusion_matrix(matrix))


def _cleanup(store: FeatureStore, options: Namespace) -> None:
    """Remove the wine and flower views' snapshots from the catalog and list the orphaned files."""
    if options.keep is None:
        _show("Snapshots", cleanup.clear_views(store))
    else:
        _show(
            "Snapshots",
            cleanup.keep_within_limit(store, options.keep).groupBy("kept").count(),
        )
    for index, (location, n_bytes) in enumerate(store.snapshots.leftovers()):
        if not index:
            print(
                "Deleted snapshots have left the catalog, but files that earlier runs wrote remain. Expire these:"
            )
        print(f"{n_bytes:>15,} bytes  {location}")


def _compact(store: FeatureStore, options: Namespace) -> None:
    """Compact each table and publish a report of unused directories."""
    for table in store.tables():
        table.compact()
    store.publish("unused_folders", store.unused_folders())
    _show("Unused folders", store.report("unused_folders"))


def _inventory(store: FeatureStore, options: Namespace) -> None:
    """List the store's tables and models."""
    _show("Tables", store.list_tables())
    _show(
        "Models",
        store.models.entries().select(
            "model_name", "model_version", "created_at", "accuracy", "remarks"
        ),
    )


def _stream(store: FeatureStore, options: Namespace) -> None:
    """Run a streaming job over a directory of Parquet files."""
    job, table_name = _STREAMS[options.name]
    if options.name == "flower-scores":
        job = partial(job, version=options.model_version)
    job(
        store,
        Feed(
            options.input, SCHEMAS[table_name], options.files_per_batch, options.every
        ),
    )


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.orderBy(df.columns[0]).show(50, truncate=False)
