"""Check that each operator's physical plans scale to large inputs."""

import re

import pytest

import corpus_pipeline
from wattledger.llm import queries, tables

# Plan attributes that hold text: columns, or the aggregation buffers of `first` and `min_by`.
TEXT_COLUMN_PATTERNS = (
    "text",
    "line",
    "row",
    "_extract_text",
    "valueSet",
    r"slot#\d+, valueWith\w+",
)


@pytest.fixture
def operators_of(spark, sample_tables, as_on_large_tables, monkeypatch, capsys):
    """Run a query and return the description of every physical operator in all its steps."""
    original_materialize = tables.materialize

    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return original_materialize(df, purpose)

    def collect_operators(query) -> list[str]:
        monkeypatch.setattr(tables, "materialize", explain_and_materialize)
        query(spark, str(sample_tables / "sf0.001")).explain("formatted")
        return capsys.readouterr().out.split("\n\n")

    return collect_operators


def stage_as_query(stage):
    def run_stage(spark, data_dir):
        return stage(spark, queries.read_table(spark, data_dir, "documents"), data_dir)

    return run_stage


@pytest.mark.parametrize(
    ("query", "text_shuffles", "built_in_only"),
    [
        (queries.secret_scan, 0, False),
        (queries.language_id, 0, False),
        (queries.personal_data, 0, True),
        (queries.sequence_packing, 0, False),
        (stage_as_query(corpus_pipeline.mix_sources), 0, True),
        (queries.jaccard_join, 1, False),
        (stage_as_query(corpus_pipeline.dedup_documents), 2, False),
        (queries.line_dedup, 2, True),
        (queries.substring_dedup, 2, False),
    ],
)
def test_text_shuffle_count(operators_of, query, text_shuffles, built_in_only):
    operators = operators_of(query)
    text_shuffle_pattern = (
        rf"\) Exchange\nInput .*\b({'|'.join(TEXT_COLUMN_PATTERNS)})#"
    )
    assert (
        sum(bool(re.search(text_shuffle_pattern, operator)) for operator in operators)
        == text_shuffles
    )
    assert not re.search("Cartesian|NestedLoop|ExistingRDD", "".join(operators))
    assert not (built_in_only and re.search("Python|Pandas|Arrow", "".join(operators)))
