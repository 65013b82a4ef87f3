"""CLI tests for the operators and the pipeline. All texts and credentials are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from wattledger.llm import cli

LINE = "one two three four"
SECRET = "token=made-up-value"
ADDRESS = "mail ada@example.org"
TEXTS = [LINE, f"{LINE}\n{SECRET}", ADDRESS]
TABLE = {
    "doc_id": [1, 2, 3],
    "text": TEXTS,
    "lang": ["en"] * 3,
    "source": ["books", "code", "web"],
    "vec_id": [1, 2, 3],
    "embedding": [[1.0, 0.0], [0.8, 0.6], [0.0, 1.0]],
    "label": [0] * 3,
}
# Maps each command line to an output column and its expected values.
CASES = {
    "redact-secrets": ("text", [LINE, f"{LINE}\n[ASSIGN]", ADDRESS]),
    "redact-personal-data": ("text", [*TEXTS[:2], "mail [EMAIL]"]),
    "identify-language --labelled {input}": ("lang_pred", ["en"] * 3),
    "dedup-lines": ("text", [LINE, SECRET, ADDRESS]),
    "dedup-passages --min-words 3": ("text", [LINE, SECRET, ADDRESS]),
    "dedup-documents --width 2 --jaccard 0.75": ("doc_id", [1, 3]),
    "dedup-vectors --cosine 0.7": ("vec_id", [1, 3]),
    "search --queries {input} --count 1": ("vec_id", [2, 1, 2]),
    "mix --weights books=2 web=3 --words 10": ("doc_id", [1, 3, 3, 3]),
    "pack --length 64": ("sequence_id", [0]),
}


@pytest.fixture(scope="module")
def table(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("commands") / "documents.parquet"
    pq.write_table(pa.table(TABLE), path)
    return path


def run(spark, command: str, table: Path, output: Path) -> int:
    args = [arg.format(input=table) for arg in command.split()]
    return cli.main([*args, f"--input={table}", f"--output={output}"], spark)


@pytest.fixture(scope="module")
def outputs(spark, table):
    """Run all commands concurrently, since each job is tiny, and return their futures."""

    def run_and_read_output(command: str) -> pa.Table:
        output = table.with_name(command.split()[0])
        assert run(spark, command, table, output) == 0
        return pq.read_table(output)

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {command: pool.submit(run_and_read_output, command) for command in CASES}


@pytest.mark.parametrize("command", CASES)
def test_command_writes_expected_output(outputs, command):
    (column, expected), actual = CASES[command], outputs[command].result()
    assert sorted(actual[column].to_pylist()) == sorted(expected)


def test_invalid_arguments_fail_without_overwriting_data(
    spark, table, tmp_path, capsys
):
    assert run(spark, "mix --weights boks=1", table, tmp_path / "out") == 1
    assert "boks" in capsys.readouterr().err
    assert run(spark, "dedup-lines", tmp_path / "absent", tmp_path / "out") == 1
    assert run(spark, "dedup-lines", table, table) == 1
    assert pq.read_table(table).to_pydict() == TABLE


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, table, store, monkeypatch
):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        is_retry = stage_calls.count("second") > 1
        return docs.filter(
            "doc_id < 3" if is_retry else "isnull(raise_error('stopped'))"
        )

    stages = [
        ("first", first_stage),
        ("second", second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output = (store.folder / "sequences").path
    checkpoint_dir = (store.folder / "stages").path
    options = [
        f"--input={table.parent}",
        f"--output={output}",
        f"--stages={checkpoint_dir}",
    ]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(options)
    corpus_pipeline.main(options)
    assert stage_calls == ["first", "second", "second"]
    assert spark.read.parquet(output).select("pieces.doc_id").collect() == [([2],)]
