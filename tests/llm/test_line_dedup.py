import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, to_sorted_tuples, documents, random_text
from wattledger.llm.line_dedup import remove_repeated_lines


def add_typos(rng, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("min_edit_length", [20, 1, None])
def test_line_dedup_matches_brute_force(
    spark, as_on_large_tables, rng, min_edit_length
):
    lengths = [*range(1, 70), 95, 96, 97, 256, 1_000]
    originals = [random_text(rng, 300)[:length] for length in lengths] + ["=" * 40]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for page in range(150):
        lines = [
            add_typos(rng, rng.choice(originals), rng.randint(0, 2)) for _ in range(6)
        ]
        footer = [
            f"This is page number {page * 37} of the whole site",
            "",
            "All rights reserved",
        ]
        texts.append(rng.choice(["\n", "\r\n"]).join(lines + footer))
    rows = list(zip([None, *rng.sample(range(-9, 900), len(texts))], reversed(texts)))
    deduped = remove_repeated_lines(documents(spark, rows), min_edit_length)
    expected = brute_force.dedup_lines(
        rows, min_edit_length or brute_force.NULL_ID_RANK
    )
    assert to_sorted_tuples(deduped, "doc_id", "text") == to_sorted_tuples(expected)


def test_detects_single_edit_at_every_position(spark, rng):
    rows = []
    for length in (31, 32, 36, 49):
        for pos in range(length + 1):
            for inserted, n_deleted in ("#", 0), ("#", 1), ("", 1):
                line = "".join(rng.choices("abcdefghé", k=length))
                rows.append(
                    (
                        len(rows),
                        f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}",
                    )
                )
    deduped = remove_repeated_lines(documents(spark, rows))
    assert to_sorted_tuples(deduped.select("n_lines", "removed_lines").distinct()) == [
        (2, [1])
    ]


def test_long_lines_are_compared_without_truncation(spark, rng):
    line = random_text(rng, 40_000)
    rows = [(1, line), (2, f"{line[:200_000]}#{line[200_000:]}"), (3, f"#{line}#")]
    deduped = remove_repeated_lines(documents(spark, rows))
    assert to_sorted_tuples(deduped, "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
        (3, []),
    ]


def test_handles_duplicate_doc_ids(spark):
    rows = [
        (1, "same\nsame"),
        (1, "same\nsame"),
        (2, "tie\nleft"),
        (2, "tie\nright"),
        (None, "tie"),
    ]
    texts = [
        text
        for _, text in to_sorted_tuples(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
        )
    ]
    assert texts in (
        ["same", "same", "left", "tie\nright", ""],
        ["same", "same", "right", "tie\nleft", ""],
    )
