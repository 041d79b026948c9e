"""Command-line interface. Run ``python -m paperloom <command>``, or pass the same arguments to ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paperloom import queries
from paperloom.models.encoders import Encoder, HashingEncoder
from paperloom.models.extractors import form_feed_pages, pdf_pages
from paperloom.models.neural import OnnxEncoder
from paperloom.operators.chunking import Chunker
from paperloom.operators.metadata import DEFAULT_SOURCE, parse_requests
from paperloom.plans.corpus import Tools, build_corpus
from paperloom.plans.harvest import MetadataService, harvest_ids, harvest_query
from paperloom.plans.search import hybrid_text_search
from paperloom.sources.feed import FeedFormat
from paperloom.sources.files import read_lines
from paperloom.sources.hosts import HttpHost, RecordedHost, RetryPolicy
from paperloom.sources.storage import save

_EXTRACTORS = {"pdf": pdf_pages, "text": form_feed_pages}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paperloom").setLevel(logging.INFO)
    options.run(options)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public queries that require only a session and directory paths, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name == "inputs" or module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            required_params = {
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            }
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and required_params <= {
                "spark",
                "data_dir",
                "model_dir",
            }:
                queries_by_name[name] = function
    return queries_by_name


def _session() -> SparkSession:
    return SparkSession.builder.appName("paperloom").getOrCreate()


def _create_encoder(options: argparse.Namespace) -> Encoder:
    return (
        OnnxEncoder(_session(), options.model_dir)
        if options.model_dir
        else HashingEncoder()
    )


def _harvest(options: argparse.Namespace) -> None:
    spark = _session()
    host = HttpHost(
        RetryPolicy(backoff=options.delay, delay=options.delay), connections=1
    )
    feed = FeedFormat(
        options.id_prefix, options.total_tag, options.primary_category_tag
    )
    service = MetadataService(options.service, host, feed)
    if options.id_file:
        harvest_ids(read_lines(spark, options.id_file), service, options.out_dir)
    else:
        harvest_query(spark, service, options.query, options.limit, options.out_dir)


def _build_corpus(options: argparse.Namespace) -> None:
    spark = _session()
    if options.responses:
        host = RecordedHost(spark.read.parquet(options.responses))
    else:
        host = HttpHost(RetryPolicy(delay=options.delay), options.connections)
    chunker = Chunker(_create_encoder(options), threshold=options.threshold)
    components = Tools(host, _EXTRACTORS[options.documents], chunker, options.source)
    entries = spark.read.parquet(options.entries)
    build_corpus(
        entries,
        components,
        options.cache_dir,
        options.out_dir,
        options.category,
        options.limit,
        options.id_file,
    )


def _search(options: argparse.Namespace) -> None:
    spark = _session()
    chunks = spark.read.parquet(options.chunks).selectExpr("chunk_id AS id", "text")
    questions = parse_requests(read_lines(spark, options.questions)).distinct()
    query_texts = questions.selectExpr("request AS query_id", "request AS text")
    hits = hybrid_text_search(
        chunks,
        query_texts,
        _create_encoder(options),
        k=options.k,
        index_dir=options.index_dir,
    )
    save(
        hits.selectExpr("query_id AS question", "rank", "id AS chunk_id", "score"),
        f"{options.out_dir}/result",
    )


def _query(options: argparse.Namespace) -> None:
    query = get_builtin_queries()[options.name]
    params = inspect.signature(query).parameters
    if "model_dir" in params and not options.model_dir:
        raise SystemExit(f"{options.name} needs --model-dir")
    dir_kwargs = {
        name: getattr(options, name)
        for name in ("out_dir", "model_dir")
        if name in params
    }
    save(query(_session(), options.data_dir, **dir_kwargs), f"{options.out_dir}/result")


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(get_builtin_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paperloom")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, help_text: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command(
        "harvest", _harvest, "land a metadata service's pages and store their entries"
    )
    add_arg("--service", required=True, help="the URL of the service's query endpoint")
    add_arg("--out-dir", required=True)
    add_arg("--query", default="cat:cs.CL", help="passed to the service unchanged")
    add_arg("--limit", type=int, default=1000, help="the number of newest results")
    add_arg("--id-file", help="wanted IDs, one per line; overrides --query and --limit")
    add_arg(
        "--delay",
        type=float,
        default=RetryPolicy.delay,
        help="seconds between requests",
    )
    add_arg(
        "--id-prefix",
        default=FeedFormat.id_prefix,
        help="how the service's entry IDs start",
    )
    add_arg(
        "--total-tag",
        default=FeedFormat.total_tag,
        help="the element with the number of results",
    )
    add_arg(
        "--primary-category-tag",
        default=FeedFormat.primary_category_tag,
        help="the element with that category",
    )

    add_arg = add_command(
        "build-corpus",
        _build_corpus,
        "download, extract and chunk papers; run again to resume",
    )
    add_arg("--entries", required=True, help="a Parquet table of harvested entries")
    add_arg("--cache-dir", required=True)
    add_arg("--out-dir", required=True)
    add_arg("--category")
    add_arg("--limit", type=int, help="the number of newest papers")
    add_arg(
        "--id-file", help="wanted IDs, one per line; overrides --category and --limit"
    )
    add_arg(
        "--documents",
        choices=_EXTRACTORS,
        default="pdf",
        help="the format of the documents",
    )
    add_arg(
        "--responses",
        help="a Parquet table of recorded answers to use instead of the network",
    )
    add_arg(
        "--connections",
        type=int,
        default=HttpHost.connections,
        help="downloads at a time",
    )
    add_arg(
        "--delay",
        type=float,
        default=RetryPolicy.delay,
        help="seconds after each download",
    )
    add_arg(
        "--model-dir",
        help="an ONNX sentence model to chunk with instead of word overlap",
    )
    add_arg(
        "--threshold",
        type=float,
        default=Chunker.threshold,
        help="the similarity below which a subject ends",
    )
    add_arg("--source", default=DEFAULT_SOURCE, help="the label of the papers' source")

    add_arg = add_command(
        "search", _search, "hybrid search of a chunks table for a file of questions"
    )
    add_arg("--chunks", required=True)
    add_arg("--questions", required=True, help="one question per line")
    add_arg("--out-dir", required=True)
    add_arg(
        "--model-dir",
        help="an ONNX sentence model to embed with instead of word overlap",
    )
    add_arg(
        "--index-dir",
        help="where to index the chunks once; later searches reuse what is there",
    )
    add_arg("-k", type=int, default=10, help="hits per question")

    add_arg = add_command(
        "query", _query, "run a ready-made query over the standard tables"
    )
    add_arg("name", choices=get_builtin_queries(), metavar="name")
    add_arg("--data-dir", required=True)
    add_arg("--out-dir", required=True)
    add_arg("--model-dir")

    add_command("list", _list, "describe the ready-made queries")
    return parser
