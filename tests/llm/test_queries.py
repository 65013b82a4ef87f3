"""Test the predefined queries and the pipeline on sample tables and edge-case inputs."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    embeddings,
    random_text,
)
from wattledger.llm import queries, tables
from wattledger.llm.embedding_dedup import near_duplicate_vectors
from wattledger.llm.jaccard_join import near_duplicate_groups
from wattledger.llm.language_id import train_identifier
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.nearest_neighbours import nearest_neighbours
from wattledger.llm.pii import train_detector
from wattledger.llm.pii_examples import generate_synthetic_examples
from wattledger.llm.secret_scan import find_secrets
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.tokens import read_tokenizer, tokenizer_path

QUERIES = [
    corpus_pipeline.run,
    queries.jaccard_join,
    queries.secret_scan,
    queries.language_id,
    queries.line_dedup,
    queries.source_mixing,
    queries.personal_data,
    queries.vector_search,
    queries.embedding_dedup,
    queries.sequence_packing,
    queries.substring_dedup,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    row key doc size node rank count cell copies ticket rate verdict Score rejected spans removed
    repeats n_removed leader candidates start length serial group leaf kept slot new_text a.b
""".split()


def run_concurrently(func, items) -> dict:
    """Map each item to `func(item)` using a thread pool, as small jobs leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(items, pool.map(func, items)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(df):
    return df.select(*[lit(name).alias(name) for name in CONFLICTING_COLUMNS], "*")


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder) -> dict:
    return run_concurrently(lambda query: query(spark, str(folder)).collect(), QUERIES)


@pytest.fixture(scope="module")
def docs(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(docs) -> list[tuple]:
    return [(doc_id, row["text"]) for doc_id, row in docs.items()]


@pytest.fixture(scope="module")
def vectors(folder) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / "embeddings.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.secret_scan, brute_force.SECRET_RULES),
        (queries.personal_data, brute_force.PII_RULES),
    ],
)
def test_span_reports_match_brute_force(results, docs, query, rules):
    assert sorted(row.doc_id for row in results[query]) == sorted(docs)
    for row in results[query]:
        text = docs[row.doc_id]["text"]
        spans = brute_force.find_validated_spans(text, rules)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in rules
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", text) or not row.spans


def test_language_id_accuracy_on_held_out_documents(results, docs):
    rows = results[queries.language_id]
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in docs
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in held_out]) >= 0.98
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.02


def test_line_dedup_removes_duplicates_and_preserves_remaining_lines(results, docs):
    rows = results[queries.line_dedup]
    line_counts = Counter(
        line.strip() for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1}
    for row in rows:
        lines = docs[row.doc_id]["text"].split("\n")
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in row.removed_lines
        )


def test_source_mixing_meets_targets(results, docs):
    by_source = {}
    for row in results[queries.source_mixing]:
        assert row.size == len(brute_force.split_words(docs[row.doc_id]["text"]))
        by_source.setdefault(docs[row.doc_id]["source"], []).append(row)
    total = sum(row.size for row in results[queries.source_mixing])
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(by_source))}
    for source, rows in by_source.items():
        sizes = [row.size for row in rows]
        target = total * weights[source] / sum(weights.values())
        assert (rows[0].source_size, rows[0].target) == pytest.approx(
            (sum(sizes), target)
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(sizes) / 2


def test_jaccard_join_matches_brute_force(results, texts):
    assert to_sorted_tuples(results[queries.jaccard_join]) == to_sorted_tuples(
        brute_force.jaccard_groups(texts, 4, "0.85")
    )


def test_vector_search_recall(results, vectors):
    ground_truth = brute_force.top_k_inner_products(
        vectors, [row[0] for row in vectors if row[0] % 20 == 0], 20
    )
    rows = results[queries.vector_search]
    assert len(rows) == 20 * len(ground_truth)
    assert (
        np.mean([(row.vec_id, row.score) in ground_truth[row.query_id] for row in rows])
        >= 0.95
    )


def test_embedding_dedup_matches_brute_force(results, vectors):
    assert to_sorted_tuples(results[queries.embedding_dedup]) == to_sorted_tuples(
        brute_force.cosine_groups(vectors, 0.93)
    )


def test_sequence_packing_chunks_and_checksums(spark, results, texts):
    tokenizer = Tokenizer.from_str(
        read_tokenizer(spark, tokenizer_path(queries.TOKENIZER_FILE))
    )
    rows = results[queries.sequence_packing]
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    assert sum(row.length for row in rows) > 0.99 * 1024 * len(
        {row.sequence_id for row in rows}
    )


def test_substring_dedup_digests_match_brute_force(results, texts):
    expected = [
        (*row[:3], sha256(row[3])) for row in brute_force.dedup_substrings(texts, 50)
    ]
    assert to_sorted_tuples(results[queries.substring_dedup]) == to_sorted_tuples(
        expected
    )


def test_pack_sequences_returns_padded_token_ids(spark):
    tokenizer = Tokenizer.from_str(
        read_tokenizer(spark, tokenizer_path(queries.TOKENIZER_FILE))
    )
    a, b, c, d = tokenizer.encode(" a b c d", add_special_tokens=False).ids
    rows = [
        (1, " a" * 1723),
        (2, " b" * 599),
        (2, " b" * 599),
        (3, " c" * 511),
        (None, " d" * 299),
    ]
    sequences = corpus_pipeline.pack_sequences(
        spark, documents(spark, rows), "unused"
    ).collect()
    expected = [
        (1024, [a] * 1024),
        (1000, [a] * 699 + [0] + [d] * 299 + [0] + [0] * 24),
        *[(600, [b] * 599 + [0] + [0] * 424)] * 2,
        (512, [c] * 511 + [0]),
    ]
    actual = [
        (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_pipeline_packs_distinct_documents_up_to_three_times(results, docs):
    chunks = [chunk for row in results[corpus_pipeline.run] for chunk in row.pieces]
    copies = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert 1 < max(copies.values()) <= 3
    assert (
        len(docs) / 2 < len(copies) == len({docs[doc_id]["text"] for doc_id in copies})
    )


def test_cli_output_matches_pipeline_result(results, folder, tmp_path):
    corpus_pipeline.main(["--input", str(folder), "--output", str(tmp_path / "out")])
    written = pq.read_table(tmp_path / "out").to_pydict()
    rows = results[corpus_pipeline.run]
    assert sum(written["n_tokens"]) == sum(
        chunk.length for row in rows for chunk in row.pieces
    )
    assert to_sorted_tuples(
        zip(written["sequence_id"], written["ids"])
    ) == to_sorted_tuples(row[:2] for row in rows)


def test_empty_tables_give_empty_results(spark, tmp_path):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(EMBEDDINGS_SCHEMA.empty_table(), tmp_path / "embeddings.parquet")
    results = run_concurrently(
        lambda query: query(spark, str(tmp_path)).collect(), QUERIES
    )
    assert not any(results.values())


def test_extra_columns_do_not_affect_results_and_pass_through_unless_overwritten(
    spark, rng
):
    text = random_text(rng, 80)
    # The token and email address are synthetic test data.
    docs = documents(
        spark, [(1, text, "north"), (2, f"{text}\ntoken={'x' * 12} a@b.org", "north")]
    )
    vectors = embeddings(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)])
    operator_inputs = {
        find_secrets: docs,
        remove_repeated_lines: docs,
        remove_repeated_passages: docs,
        near_duplicate_groups: docs,
        train_detector(generate_synthetic_examples(spark, 500)).find: docs,
        lambda df: train_identifier(df).identify(df): docs,
        near_duplicate_vectors: vectors,
        lambda df: nearest_neighbours(df, df): vectors,
    }

    def check_operator(operator) -> None:
        baseline = operator(operator_inputs[operator])
        with_extras = operator(with_conflicting_columns(operator_inputs[operator]))
        assert to_sorted_tuples(with_extras, *baseline.columns) == to_sorted_tuples(
            baseline
        )
        extra_values = with_extras.drop(*baseline.columns).first().asDict()
        expected = [
            name for name in CONFLICTING_COLUMNS if name.lower() not in baseline.columns
        ]
        assert extra_values == (
            {} if "query_id" in baseline.columns else dict(zip(expected, expected))
        )

    run_concurrently(check_operator, list(operator_inputs))


def test_each_pipeline_stage_handles_edge_case_rows(spark, rng):
    clean_rows = [
        (doc_id, random_text(rng, 120), "north", rng.choice(["a", "b", None]))
        for doc_id in range(100, 220)
    ]
    first, second, third = (row[1] for row in clean_rows[:3])
    edge_case_rows = [
        (None, random_text(rng, 30_000), None, None),
        clean_rows[5],
        *enumerate([None, "", "12 34"]),
    ]
    edge_case_rows += [
        (300, first),
        (301, f"{second} kari kari"),
        (302, f"{third}.\nvel undra"),
        (303, EDGE_CASE_TEXTS[4]),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + edge_case_rows).withColumn(
            "n_chars", length("text").cast("long")
        )
    )
    schema, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        assert docs.filter("n_chars != length(text) OR size != 'size'").isEmpty()
        docs = tables.stored(stage(spark, docs, "unused"), name)
        is_packed = name == "sequence_packing"
        doc_rows = (
            docs.select(inline("pieces")).filter("start = 0") if is_packed else docs
        )
        id_counts[name] = Counter(
            row.doc_id for row in doc_rows.select("doc_id").collect()
        )
    retained_ids = Counter([None, *range(100, 220)])
    assert id_counts["language_id"] == retained_ids + Counter([105, 300, 301, 302])
    assert id_counts["line_dedup"] == retained_ids + Counter([105, 301, 302])
    assert id_counts["jaccard_join"] == retained_ids + Counter([302])
    assert (
        id_counts["sequence_packing"]
        == id_counts["source_mixing"]
        != id_counts["jaccard_join"]
    )
