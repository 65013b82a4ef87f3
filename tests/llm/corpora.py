"""Small synthetic test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
SYLLABLES = {
    "north": "ka ri sto vel un dra mi os ger tha".split(),
    "south": "la cio ña por es que do mi ra zu".split(),
    "east": "ка ри сто вел ун дра ми ос гер та".split(),
}
# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\ufeffé 😀 a\u00a0b\u2028c\x00d\x1ce",
    "\n\n",
    "12 34",
]


def words(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "north") -> str:
    return " ".join(words(rng, count, lang))


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, deletions or insertions to `text`."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(tokens) + 1)
        tokens[i : i + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), "south")
    return " ".join(tokens)


def _make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of `doc_id`, `text` and optionally `lang` and `source`."""
    return _make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of `vec_id`, `embedding` and optionally `label`."""
    return _make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, preserving duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return sorted(map(tuple, rows), key=repr)
