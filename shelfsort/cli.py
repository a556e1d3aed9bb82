"""The command line: one run from files to files, with its summary printed as JSON."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict

from shelfsort.grocery import GROCERY
from shelfsort.plans.annotate import AnnotationError, LiveAnswers
from shelfsort.plans.run import (
    RunSummary,
    TargetNotMet,
    load_settings,
    run_classification,
)
from shelfsort.session import build_session
from shelfsort.sources.catalog import Catalog
from shelfsort.sources.hosted_annotator import (
    API_KEY_VARIABLE,
    DEFAULT_ENDPOINT,
    HostedAnnotator,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 on a missed target or annotator error, 2 on bad input."""
    args = _build_parser().parse_args(argv)
    try:
        summary = _run(args)
    except (TargetNotMet, AnnotationError, ValueError, FileNotFoundError) as error:
        print(f"shelfsort: {error}", file=sys.stderr)
        return 1 if isinstance(error, RuntimeError) else 2
    print(json.dumps(asdict(summary), indent=2))
    return 0


def _run(args: argparse.Namespace) -> RunSummary:
    spark = build_session()
    settings = load_settings(spark, args.config, args.llm_batch_size, args.llm_model)
    answers = None
    if args.enable_llm:
        answers = LiveAnswers(
            HostedAnnotator(settings.llm_model, args.llm_endpoint, args.api_key),
            concurrency=args.llm_concurrency,
            requests_per_minute=args.llm_requests_per_minute,
            max_attempts=args.llm_attempts,
            strict=not args.skip_failed_batches,
        )
    return run_classification(
        spark,
        args.input,
        args.output,
        artifacts_dir=args.artifacts_dir,
        config=settings,
        category_column=args.category_column,
        schema=args.schema,
        encoding=args.encoding,
        infer_types=args.infer_types,
        keep_order=args.keep_order,
        taxonomy=Catalog(spark, args.taxonomy).taxonomy() if args.taxonomy else GROCERY,
        answers=answers,
        label_column=args.label_column,
        target_accuracy=args.target_accuracy,
        enforce_target=args.enforce_target,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shelfsort", description=__doc__)

    add = parser.add_argument_group("tables").add_argument
    add(
        "--input",
        required=True,
        help="file or folder ending in .parquet, .csv, .xlsx or .xls",
    )
    add("--output", help="folder to replace; default: NAME_classified beside the input")
    add("--artifacts-dir", default="artifacts", help="where the run leaves its records")
    add("--category-column", help="what to classify; default: found by name or type")
    add("--schema", help="the input's columns as DDL; without it, CSV is read as text")
    add(
        "--infer-types",
        action="store_true",
        help="type CSV columns where no value changes",
    )
    add(
        "--encoding",
        help="that of CSV input; default: by its byte-order mark, else UTF-8",
    )
    add(
        "--keep-order",
        action="store_true",
        help="write the rows in the order of the input",
    )
    add("--config", help="YAML file of settings")
    add("--taxonomy", help="folder with the two taxonomy tables; default: built in")

    add = parser.add_argument_group("evaluation").add_argument
    add("--label-column", help="true labels to measure against")
    add("--target-accuracy", type=float, help="the accuracy to reach, from 0 to 1")
    add("--enforce-target", action="store_true", help="exit with status 1 on a miss")

    add = parser.add_argument_group("annotator").add_argument
    add(
        "--enable-llm",
        action="store_true",
        help="ask a language model about weak names",
    )
    add("--llm-endpoint", default=DEFAULT_ENDPOINT, help="a chat-completions URL")
    add("--llm-model", help="overrides the setting llm_model")
    add("--llm-batch-size", type=int, help="overrides the setting llm_batch_size")
    add(
        "--llm-concurrency",
        type=int,
        default=LiveAnswers.concurrency,
        help="calls at a time",
    )
    add(
        "--llm-attempts",
        type=int,
        default=LiveAnswers.max_attempts,
        help="tries per batch",
    )
    add(
        "--llm-requests-per-minute", type=float, help="rate limit for the whole cluster"
    )
    add("--api-key", help=f"default: {API_KEY_VARIABLE} in the executors' environment")
    add(
        "--skip-failed-batches",
        action="store_true",
        help="go on without unusable replies",
    )
    return parser
