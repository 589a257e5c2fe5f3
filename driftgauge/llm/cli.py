"""Corpus CLI: each command reads Parquet and writes one operator's full output.

The output folder must not exist, so a command never overwrites or appends to earlier results.
Commands that filter or trim documents preserve the input columns, so they can be chained.
"""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from driftgauge.llm.decontamination import find_contamination
from driftgauge.llm.frames import unwrap_columns, wrap_columns
from driftgauge.llm.jaccard import drop_near_duplicates
from driftgauge.llm.language_model import score_corpus
from driftgauge.llm.packing import assemble_sequences, pack_pieces
from driftgauge.llm.quality import fit_quality_model, score_quality
from driftgauge.llm.search import build_index, top_k
from driftgauge.llm.sharding import assign_shards, write_shards
from driftgauge.llm.substrings import remove_repeats
from driftgauge.llm.tokens import tokenize_and_split
from driftgauge.llm.url_filter import ALLOW, BLOCK, classify_urls
from driftgauge.llm.warc.archive import archive_pages
from driftgauge.session import build_session
from driftgauge.sources import files

# An option without a default is required.
_OPTIONS = {
    "input": {"help": "the table to read, Parquet"},
    "output": {"help": "a new folder to write to"},
    "labels": {"help": "doc_id and a quality of 0 or 1, Parquet"},
    "min-score": {"help": "the least score to keep", "type": float, "default": 0.5},
    "shingle-words": {"help": "the words of a shingle", "type": int, "default": 5},
    "similarity": {
        "help": "the least Jaccard similarity of a link",
        "type": float,
        "default": 0.8,
    },
    "window": {"help": "the fewest words of a repeat", "type": int, "default": 50},
    "benchmark": {"help": "item_id and text, Parquet"},
    "learn-from": {
        "help": "an SQL condition for the rows to learn from",
        "default": "true",
    },
    "tokenizer": {"help": "a JSON file of the tokenizers library"},
    "end-id": {"help": "the token id that ends a document", "type": int},
    "tokens": {"help": "the most tokens of a sequence", "type": int, "default": 4096},
    "shards": {"help": "the number of shards", "type": int},
    "rules": {"help": "pattern and verdict, Parquet"},
    "otherwise": {"help": "the verdict if no rule fits", "choices": (ALLOW, BLOCK)},
    "queries": {
        "help": "vec_id and embedding, Parquet; a query skips the vector with its id"
    },
    "neighbours": {"help": "the results for each query", "type": int, "default": 5},
}


def _filter_by_quality(docs: DataFrame, args: Namespace) -> None:
    """Train a quality model on labelled documents and filter the corpus by score."""
    model = fit_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    scored_df = score_quality(wrap_columns(docs, text=col("text")), model)
    unwrap_columns(scored_df.filter(col("score") >= args.min_score)).write.parquet(
        args.output
    )


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    drop_near_duplicates(docs, args.shingle_words, args.similarity).write.parquet(
        args.output
    )


def _remove_repeats(docs: DataFrame, args: Namespace) -> None:
    """Remove passages that also appear in a document with a smaller id."""
    remove_repeats(docs, args.window).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that overlap any benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    flagged_df = find_contamination(wrap_columns(docs, text=col("text")), benchmark)
    unwrap_columns(flagged_df.filter(~col("contaminated"))).write.parquet(args.output)


def _score(docs: DataFrame, args: Namespace) -> None:
    """Compute each document's log probability and bits per byte under a corpus language model."""
    score_corpus(docs, expr(args.learn_from)).write.parquet(args.output)


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the documents and write the token ids of packed training sequences."""
    pieces = tokenize_and_split(docs, args.tokenizer, args.tokens, args.end_id)
    assemble_sequences(pack_pieces(pieces, args.tokens)).write.parquet(args.output)


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents, in id order, as shards of equal size in bytes."""
    write_shards(assign_shards(docs, args.shards), args.output)


def _classify_urls(pages: DataFrame, args: Namespace) -> None:
    """Classify each page as allowed or blocked by the rule that matches its URL."""
    rules = pages.sparkSession.read.parquet(args.rules)
    classify_urls(pages, rules, args.otherwise).write.parquet(args.output)


def _archive(pages: DataFrame, args: Namespace) -> None:
    """Write pages as WARC archives with deduplicated payloads."""
    archive_pages(pages, args.output)


def _search(vectors: DataFrame, args: Namespace) -> None:
    """Find the vectors with the highest inner product for each query."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    top_k(build_index(vectors), queries, args.neighbours).write.parquet(args.output)


_COMMANDS = {
    "quality": (_filter_by_quality, "labels min-score"),
    "near-duplicates": (_drop_near_duplicates, "shingle-words similarity"),
    "repeats": (_remove_repeats, "window"),
    "decontaminate": (_decontaminate, "benchmark"),
    "score": (_score, "learn-from"),
    "pack": (_pack, "tokenizer end-id tokens"),
    "shard": (_shard, "shards"),
    "judge-urls": (_classify_urls, "rules otherwise"),
    "archive": (_archive, ""),
    "search": (_search, "queries neighbours"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all corpus commands."""
    parser = argparse.ArgumentParser(
        "driftgauge.llm", description="Prepare a text corpus"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for option in ("input", "output", *options.split()):
            kwargs = dict(_OPTIONS[option])
            if "default" in kwargs:
                kwargs["help"] += " (default: %(default)s)"
            subparser.add_argument(
                f"--{option}", required="default" not in kwargs, **kwargs
            )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, failing before any work is done if the output path already exists."""
    if files.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already; name a new folder.")
    args.job(spark.read.parquet(args.input), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        run(build_session(), args)
    except FileExistsError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
