"""Five-stage pipeline that turns raw documents into padded training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input directory.
All but the last preserve the `documents` schema. Run as a script, it writes the sequences.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wattledger.llm.jaccard_join import drop_near_duplicates
from wattledger.llm.language_id import train_identifier
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.mixing import plan_mix, compute_corpus_stats
from wattledger.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from wattledger.llm.queries import TOKENIZER_FILE, read_table, source_targets
from wattledger.llm.tables import (
    WORD,
    pack_input_columns,
    deliver,
    freeing_shuffles,
    stored,
)
from wattledger.llm.tokens import tokenizer_path
from wattledger.session import build_session
from wattledger.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, including texts without letters."""
    identified = train_identifier(docs).identify(
        pack_input_columns(docs, text=col("text"))
    )
    return deliver(identified.filter(~col("rejected")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars`, and drop documents that lose all their words."""
    deduped = remove_repeated_lines(
        pack_input_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    text = col("text")
    is_unchanged = size("removed_lines") == 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length(text)
        )
    return deliver(deduped.filter(is_unchanged | text.rlike(WORD)), **updates)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Upsampled copies keep their `doc_id`."""
    corpus_stats = compute_corpus_stats(docs)
    return plan_mix(corpus_stats, {"source": source_targets(corpus_stats)}).apply(docs)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents, including duplicates, into sequences of at most 1024 tokens.

    Return one row per `sequence_id` with its padded `ids`, `n_tokens`, and `pieces` positions.
    """
    chunks = chunk_documents(docs, tokenizer or tokenizer_path(TOKENIZER_FILE))
    return assemble_sequences(pack_pieces(chunks))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def _run_stages(
    stages: Sequence[tuple[str, Callable]],
    spark: SparkSession,
    sf_dir: str,
    kept: Store | None = None,
) -> DataFrame:
    """Run `stages` in order. If `kept` is given, checkpoint to it and skip completed stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        if kept is None:
            docs = stored(stage(spark, docs, sf_dir), name)
        elif kept.table(name).exists():
            docs = kept.read(name)
        else:
            with freeing_shuffles(spark):
                docs = kept.write(name, stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Clean, mix and pack a corpus, and write its padded sequences of token ids as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--tokenizer", help=f"by default {TOKENIZER_FILE} in TOKENIZER_DIR"
    )
    parser.add_argument(
        "--stages",
        help="folder for each stage's documents; repeat it to resume on the same input",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    tokenizer = args.tokenizer or tokenizer_path(TOKENIZER_FILE)
    checkpoint_store = Store.at(spark, args.stages) if args.stages else None
    docs = _run_stages(STAGES[:-1], spark, args.input, checkpoint_store)
    pack_sequences(spark, docs, args.input, tokenizer).write.parquet(args.output)


if __name__ == "__main__":
    main()
