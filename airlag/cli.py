"""Command-line entry point. Each subcommand's arguments are derived from its job function's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airlag.plans.evaluation.curves import compare_runs
from airlag.plans.evaluation.registry import register_runs, show_latest_run
from airlag.plans.ingest.airports import load_airports
from airlag.plans.ingest.daily import export_monthly_totals
from airlag.plans.ingest.history import load_history
from airlag.plans.ingest.uploads import load_uploads
from airlag.plans.medallion.bootstrap import StageFailedError, build_platform
from airlag.plans.medallion.bronze import extend_bronze
from airlag.plans.medallion.gold_bi import publish_reporting_table
from airlag.plans.medallion.refresh import refresh
from airlag.plans.medallion.silver import merge_landed
from airlag.plans.models.alerting import score_month, train_alert_model
from airlag.plans.models.comparison import compare_backends
from airlag.plans.models.nightly import retrain_and_score
from airlag.plans.models.outlook import publish_outlook
from airlag.plans.models.production import train_production
from airlag.plans.reports.forecast_alerts import write_alert_reports
from airlag.plans.reports.forecasts import compact_forecasts
from airlag.plans.reports.operator_alerts import show_alerts
from airlag.plans.reports.stored import run_report
from airlag.plans.serving.feature_store import publish_features, reconcile_features
from airlag.plans.serving.predict import predict
from airlag.plans.serving.prediction_log import delete_predictions
from airlag.plans.serving.year_scoring import score_year
from airlag.session import build_session
from airlag.sources.tables import list_obsolete
from airlag.streaming.alert_state import maintain_alerts
from airlag.streaming.ingest import ingest_messages
from airlag.streaming.layers import maintain_layers
from airlag.streaming.predictions import serve_requests
from airlag.streaming.silver import maintain_silver
from airlag.streaming.views import publish_view

COMMANDS: dict[str, Callable] = {
    "build": build_platform,
    "load-history": load_history,
    "load-airports": load_airports,
    "load-uploads": load_uploads,
    "roll-up-daily": export_monthly_totals,
    "refresh": refresh,
    "extend-bronze": extend_bronze,
    "merge-silver": merge_landed,
    "publish-reporting": publish_reporting_table,
    "publish-features": publish_features,
    "reconcile-features": reconcile_features,
    "train-production": train_production,
    "train-alerts": train_alert_model,
    "compare-backends": compare_backends,
    "compare-runs": compare_runs,
    "register-runs": register_runs,
    "latest-run": show_latest_run,
    "score-month": score_month,
    "score-year": score_year,
    "nightly": retrain_and_score,
    "forecast": publish_outlook,
    "compact-forecasts": compact_forecasts,
    "alert-reports": write_alert_reports,
    "report": run_report,
    "list-alerts": show_alerts,
    "predict": predict,
    "delete-predictions": delete_predictions,
    "list-obsolete": list_obsolete,
    "stream-ingest": ingest_messages,
    "stream-silver": maintain_silver,
    "stream-layers": maintain_layers,
    "stream-predict": serve_requests,
    "stream-alerts": maintain_alerts,
    "stream-view": publish_view,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=annotation)
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        value_type = get_args(annotation)[0] if get_args(annotation) else annotation
        nargs = "+" if get_origin(annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=value_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build one subparser per job. Required parameters are positional; settings dataclass fields become options."""
    parser = argparse.ArgumentParser(
        prog="airlag", description="Monthly flight-delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_argument(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_argument(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: dict) -> Any:
    if is_dataclass(parameter.default):
        return type(parameter.default)(
            **{field.name: args[field.name] for field in fields(parameter.default)}
        )
    return args[parameter.name]


def _report_result(result: Any) -> None:
    """Await a streaming query, show the first rows of a DataFrame, or print any other result as JSON."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    else:
        outputs = vars(result) if is_dataclass(result) else result
        dataframes = {
            name: value
            for name, value in outputs.items()
            if isinstance(value, DataFrame)
        }
        print(
            json.dumps(
                {name: outputs[name] for name in outputs if name not in dataframes},
                indent=2,
                default=str,
            )
        )
        for df in dataframes.values():
            df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airlag").setLevel(logging.INFO)
    job = COMMANDS[args["command"]]
    spark = build_session(f"airlag {args['command']}")
    try:
        _report_result(
            job(
                spark,
                **{
                    parameter.name: _resolve_argument(parameter, args)
                    for parameter in _get_job_parameters(job)
                },
            )
        )
    except (ValueError, FileNotFoundError, FileExistsError, StageFailedError) as error:
        raise SystemExit(f"airlag {args['command']}: error: {error}") from error
