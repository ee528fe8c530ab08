"""Index a volume, search its index, or run one of the ready-made queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from leafmill.functions.filetypes import IMAGES
from leafmill.plans.options import JOB_OPTIONS, build_job_from_options
from leafmill.queries import (
    assistants,
    documents,
    indexing,
    models,
    parsing,
    retrieval,
    stages,
    streams,
    volume,
)
from leafmill.session import submitted_session

QueryFunction = Callable[..., DataFrame]

_QUERY_MODULES = (
    stages,
    volume,
    parsing,
    documents,
    indexing,
    retrieval,
    assistants,
    streams,
    models,
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public functions in :mod:`leafmill.queries` that only require a session and a data directory."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def _index(options: argparse.Namespace) -> None:
    spark = submitted_session()
    job = build_job_from_options(spark, vars(options), mime_pattern=options.types)
    if options.full_refresh:
        job.full_refresh().groupBy("action").count().show()
    elif options.repair:
        print(json.dumps(job.repair()._asdict()))
    else:
        print(json.dumps(job.run(options.label)._asdict()))


def _search(options: argparse.Namespace) -> None:
    spark = submitted_session()
    index = build_job_from_options(spark, vars(options)).index
    questions = spark.createDataFrame(
        list(enumerate(options.questions)), "question_id bigint, text string"
    )
    hits = index.search(questions, options.hits).select(
        "question_id", "rank", "score", "path", "text"
    )
    hits.orderBy("question_id", "rank").show(
        len(options.questions) * options.hits, truncate=False
    )


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    if options.out and "out" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.name} keeps no tables, so it takes no --out. Use --save for its result."
        )
    result = query(
        submitted_session(),
        options.data,
        **({"out": options.out} if options.out else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    print("\n".join(f"{name:24}{summary}" for name, summary in summaries.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leafmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parser = argparse.ArgumentParser(add_help=False)
    for name, (doc, default) in JOB_OPTIONS.items():
        job_parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=f"{doc} (default: {default})" if default else doc,
        )

    index = subparsers.add_parser(
        "index",
        parents=[job_parser],
        help="ingest, parse and index the files that are new",
    )
    index.add_argument(
        "--types",
        default=IMAGES,
        help="a LIKE pattern of the MIME types to parse (default: images)",
    )
    index.add_argument("--label", help="note the run in the ledger under this label")
    mode = index.add_mutually_exclusive_group()
    mode.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild everything from the files that exist now",
    )
    mode.add_argument(
        "--repair",
        action="store_true",
        help="try the parses and embeddings that failed again",
    )
    index.set_defaults(run=_index)

    search = subparsers.add_parser(
        "search",
        parents=[job_parser],
        help="show the passages closest to some questions",
    )
    search.add_argument("questions", nargs="+")
    search.add_argument(
        "--hits",
        type=int,
        default=5,
        help="how many passages to show for each (default: 5)",
    )
    search.set_defaults(run=_search)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of input tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument(
        "--out",
        help="the folder for the query's own tables and progress; give it again to resume",
    )
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    query.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leafmill").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"leafmill: {error}\n")
