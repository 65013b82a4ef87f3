"""Apply one corpus operator to a Parquet table, and write its full output as a new one."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.llm import mixing, packing
from wattledger.llm.embedding_dedup import near_duplicate_vectors
from wattledger.llm.jaccard_join import drop_near_duplicates
from wattledger.llm.language_id import train_identifier
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.nearest_neighbours import nearest_neighbours
from wattledger.llm.pii import train_detector
from wattledger.llm.pii_examples import generate_synthetic_examples
from wattledger.llm.queries import TOKENIZER_FILE
from wattledger.llm.secret_scan import find_secrets
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.tokens import tokenizer_path
from wattledger.session import build_session
from wattledger.sources.folders import Folder


def source_weight(text: str) -> tuple[str, float]:
    """Parse a `SOURCE=WEIGHT` argument."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


OPTIONS = {
    "--input": {"required": True, "help": "Parquet table of documents or embeddings"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--examples": {
        "help": "table of text and true spans; by default invented sentences"
    },
    "--labelled": {
        "help": "table of text and lang to learn from; by default the input"
    },
    "--min-words": {
        "type": int,
        "default": 50,
        "help": "length of the shortest repeat",
    },
    "--width": {"type": int, "default": 5, "help": "words in a shingle"},
    "--jaccard": {
        "type": float,
        "default": 0.8,
        "help": "least similarity of duplicates",
    },
    "--cosine": {
        "type": float,
        "default": 0.93,
        "help": "least similarity of duplicates",
    },
    "--queries": {"required": True, "help": "table of the vectors to search for"},
    "--count": {"type": int, "default": 20, "help": "neighbours per query"},
    "--recall": {
        "type": float,
        "default": 0.95,
        "help": "share of true neighbours to find",
    },
    "--weights": {
        "type": source_weight,
        "nargs": "+",
        "required": True,
        "help": "SOURCE=WEIGHT",
    },
    "--words": {"type": int, "help": "size of the mix; by default that of the input"},
    "--tokenizer": {"help": f"by default {TOKENIZER_FILE} in TOKENIZER_DIR"},
    "--length": {"type": int, "default": 1024, "help": "tokens in a sequence"},
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, path).existing_path())


def _replace_text_with_redacted(df: DataFrame) -> DataFrame:
    return df.withColumn("text", df["redacted"]).drop("redacted")


def redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials in the text with tags, and list the redacted spans."""
    return _replace_text_with_redacted(find_secrets(docs))


def redact_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace addresses, card and phone numbers with tags, and list the redacted spans."""
    spark = docs.sparkSession
    examples = (
        _read_parquet(spark, args.examples)
        if args.examples
        else generate_synthetic_examples(spark)
    )
    return _replace_text_with_redacted(train_detector(examples).find(docs))


def identify_language(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's language and whether every model rejects it."""
    labelled = (
        _read_parquet(docs.sparkSession, args.labelled) if args.labelled else docs
    )
    return train_identifier(labelled).identify(docs)


def dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    return remove_repeated_lines(docs)


def dedup_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return remove_repeated_passages(docs, args.min_words)


def dedup_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, args.width, args.jaccard)


def dedup_vectors(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first embedding of each group of near duplicates within a label."""
    return (
        near_duplicate_vectors(vectors, args.cosine)
        .filter("kept")
        .drop("kept", "component_id")
    )


def search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the embeddings with the largest inner products for each query."""
    queries = _read_parquet(vectors.sparkSession, args.queries)
    return nearest_neighbours(vectors, queries, args.count, args.recall)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Resample documents so word counts follow the source weights. Unlisted sources are dropped."""
    corpus_stats = mixing.compute_corpus_stats(docs)
    sizes = corpus_stats.sizes("source")
    weights = dict(args.weights)
    if unknown_sources := sorted(weights.keys() - sizes.keys()):
        raise InputError(f"no document has the source {', '.join(unknown_sources)}")
    total_words = sum(sizes.values()) if args.words is None else args.words
    targets = mixing.capped_targets(sizes, weights, total_words)
    return mixing.plan_mix(corpus_stats, {"source": targets}).apply(docs)


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into padded sequences of token ids."""
    chunks = packing.chunk_documents(
        docs, args.tokenizer or tokenizer_path(TOKENIZER_FILE), args.length
    )
    return packing.assemble_sequences(
        packing.pack_pieces(chunks, args.length), args.length
    )


COMMANDS = {
    redact_secrets: (),
    redact_personal_data: ("--examples",),
    identify_language: ("--labelled",),
    dedup_lines: (),
    dedup_passages: ("--min-words",),
    dedup_documents: ("--width", "--jaccard"),
    dedup_vectors: ("--cosine",),
    search: ("--queries", "--count", "--recall"),
    mix: ("--weights", "--words"),
    pack: ("--tokenizer", "--length"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator, using its function name and docstring."""
    parser = argparse.ArgumentParser(
        prog="python -m wattledger.llm", description=__doc__
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subcommand = subcommands.add_parser(name, help=help_text, description=help_text)
        subcommand.set_defaults(command=command)
        for option in ("--input", "--output", *options):
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if the input is invalid or the output already exists."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session("wattledger-corpus")
    try:
        if Folder(spark, args.output).exists():
            raise InputError(f"{args.output} already exists")
        args.command(_read_parquet(spark, args.input), args).write.parquet(args.output)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
