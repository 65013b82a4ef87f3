"""Queries that run each operator with production settings on a full table from an input folder."""

from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wattledger.llm import mixing, packing, pii_candidates
from wattledger.llm.embedding_dedup import near_duplicate_vectors
from wattledger.llm.jaccard_join import near_duplicate_groups
from wattledger.llm.language_id import train_identifier
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.nearest_neighbours import nearest_neighbours
from wattledger.llm.pii import train_detector
from wattledger.llm.pii_examples import generate_synthetic_examples
from wattledger.llm.secret_scan import find_secrets
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.tables import text_or_empty
from wattledger.llm.tokens import tokenizer_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents` or `embeddings` table from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document: counts and a digest of `certain` spans, plus all spans."""
    spans_df = find_secrets(read_table(spark, folder, "documents"))
    return _span_report(spans_df, ("assign", "access", "hex"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained without the 20% `held_out` split."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    predictions = train_identifier(docs.filter(fold != 0)).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    deduped = remove_repeated_lines(read_table(spark, folder, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def source_targets(stats: mixing.CorpusStats) -> mixing.GroupAmounts:
    """Allocate the corpus's total word count across sources, cycling through `SOURCE_WEIGHTS`."""
    sizes = stats.sizes("source")
    return mixing.capped_targets(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), sum(sizes.values())
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words `taken` from each document when resampling every source to its `target`."""
    stats = mixing.compute_corpus_stats(read_table(spark, folder, "documents"))
    targets = source_targets(stats)
    targets_table = pa.table(
        {
            "cell": pa.array([[source] for source in targets], pa.list_(pa.string())),
            "target": pa.array(list(targets.values()), pa.float64()),
        }
    )
    sources = stats.cells.withColumnRenamed("size", "source_size")
    sources = sources.join(spark.createDataFrame(targets_table), "cell")
    report = mixing.plan_mix(stats, {"source": targets}).report()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return report.join(broadcast(sources), "cell").select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of `certain` spans, plus all spans."""
    spans_df = train_detector(generate_synthetic_examples(spark)).find(
        read_table(spark, folder, "documents")
    )
    return _span_report(spans_df, pii_candidates.PII_KINDS)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), count=20
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group same-label vectors linked by cosine similarity >= 0.93, and count each one's links."""
    groups = near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 1024-token sequences; return each piece's position and token id checksum."""
    pieces = packing.chunk_documents(docs, tokenizer_path(TOKENIZER_FILE))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Run `packed_pieces` on all documents."""
    return packed_pieces(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 50+ words; report counts and a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=50
    )
    words = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def _span_report(spans_df: DataFrame, certain_kinds: Sequence[str]) -> DataFrame:
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return spans_df.select(
        "doc_id",
        *[count_certain_spans(kind).alias(f"n_{kind}") for kind in certain_kinds],
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
