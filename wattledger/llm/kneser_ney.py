"""Interpolated Kneser-Ney character models, one per language.

Spark counts the n-grams of all texts and derives continuation counts, context totals and discount
statistics. A trained model consists of two sorted arrays of hashes with their weights.
No n-grams are pruned: the most frequent are held in memory for broadcasting, the rest in a table.
Text is normalized to lowercase letters and marks; any run of other characters becomes one space.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    least,
    left,
    lit,
    nullif,
    reverse,
    right,
    sequence,
    when,
)

from wattledger.errors import InputError
from wattledger.llm.batches import (
    map_texts,
    lengths_to_offsets,
    row_hashes,
    sliding_windows,
    slice_texts,
)
from wattledger.llm.tables import stored

MAX_LANGUAGES = 2_000
_NUM_CODE_POINTS = 0x110000
_SPACE = ord(" ")


@dataclass(frozen=True)
class HashArray:
    """A lookup table of weights keyed by sorted 64-bit hashes."""

    keys: np.ndarray
    weights: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key's weight by binary search, using `default` for missing keys."""
        if not len(self.keys):
            return np.full(len(keys), default)
        idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[idx] == keys, self.weights[idx], default)

    def plus(self, keys: np.ndarray, weights: np.ndarray) -> "HashArray":
        """Return a copy with the new entries inserted. The new keys are deduplicated first."""
        keys, first_idx = np.unique(keys, return_index=True)
        idx = np.searchsorted(self.keys, keys)
        return HashArray(
            np.insert(self.keys, idx, keys),
            np.insert(self.weights, idx, weights[first_idx]),
        )


@dataclass(frozen=True)
class CharacterModel:
    """P(c | context) = shares[context + c] + backoffs[context] * P(c | shorter context)."""

    shares: HashArray
    backoffs: HashArray


@dataclass(frozen=True)
class LanguageModels(Mapping[str, CharacterModel]):
    """Per-language models, split into in-memory `common` weights and an optional `rest` table.

    `rest` has columns `lang`, `key`, `is_context` and `weight`. The split is by key and is the same
    for all languages. Looking up a language collects its full model to the driver.
    """

    common: dict[str, CharacterModel]
    rest: DataFrame | None

    def __getitem__(self, lang: str) -> CharacterModel:
        models = {lang: self.common[lang]}
        if self.rest is not None:
            models = extend_models(
                models, self.rest.filter(col("lang") == lang).toArrow()
            )
        return models[lang]

    def __contains__(self, lang: object) -> bool:
        return lang in self.common

    def __iter__(self) -> Iterator[str]:
        return iter(self.common)

    def __len__(self) -> int:
        return len(self.common)


def count_grams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Return the `count` of each `gram` in `text`, grouped by `lang` and `fold`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            for row, group in enumerate(
                zip(batch["lang"].to_pylist(), batch["fold"].to_pylist())
            ):
                groups[group].append(row)
            for (lang, fold), rows in groups.items():
                for texts in slice_texts(batch["text"].take(rows)):
                    grams, inverse = _distinct_grams(
                        _encode_texts(texts, order)[0], order
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "fold": pa.repeat(fold, len(grams)),
                            "gram": pa.array(
                                grams.view(f"<U{order}").ravel(), pa.string()
                            ),
                            "count": np.bincount(inverse),
                        }
                    )

    partial_counts = labelled_df.mapInArrow(
        count_batches, "lang string, fold long, gram string, count long"
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def estimate(counts: DataFrame, order: int, max_grams: int) -> LanguageModels:
    """Fit an unpruned model per language in `counts`, with at most `max_grams` n-grams in memory."""
    return next(estimate_each(counts, [lit(True)], order, max_grams))


def estimate_each(
    counts: DataFrame, filters: Sequence[Column], order: int, max_grams: int
) -> Iterator[LanguageModels]:
    """Fit models as in `estimate` on each filtered subset of `counts`, sharing the shuffles."""
    subsets = range(len(filters))
    grams = stored(_adjusted_counts(counts, filters, order), "gram-counts")
    stats = _discount_stats(grams, subsets, order)
    weights = _compute_weights(
        grams, counts.sparkSession.createDataFrame(stats), subsets, order
    )
    if fits_in_memory := sum(stats["grams"].to_pylist()) <= max_grams:
        weights = stored(weights, "weights")
        is_common = lit(True)
    else:
        # Window partitions stay small: a key has at most two rows per language.
        frequency = F.sum("uses").over(Window.partitionBy("key"))
        weights = stored(
            weights.withColumn("magnitude", F.length(F.bin(frequency))), "weights"
        )
        is_common = col("magnitude") > _cutoff_magnitude(weights, max_grams)
    empty_array = HashArray(np.empty(0, np.int64), np.empty(0))
    for subset in subsets:
        languages = sorted(
            {row["lang"] for row in stats.to_pylist() if row[f"seen{subset}"]}
        )
        empty_models = dict.fromkeys(
            languages, CharacterModel(empty_array, empty_array)
        )
        subset_df = weights.filter(col(f"weight{subset}").isNotNull())
        columns = ["lang", "key", "is_context", col(f"weight{subset}").alias("weight")]
        common = extend_models(
            empty_models, subset_df.filter(is_common).select(columns).toArrow()
        )
        yield LanguageModels(
            common,
            None if fits_in_memory else subset_df.filter(~is_common).select(columns),
        )


def extend_models(
    models: dict[str, CharacterModel], rows: pa.Table
) -> dict[str, CharacterModel]:
    """Return `models` with the weights in `rows` added. `rows` has the `LanguageModels.rest` schema."""
    keys, weights, is_context = (
        rows[name].to_numpy() for name in ("key", "weight", "is_context")
    )
    encoded_langs = rows["lang"].combine_chunks().dictionary_encode()
    lang_ids = encoded_langs.indices.to_numpy()
    groups = np.split(
        np.argsort(lang_ids, kind="stable"), np.cumsum(np.bincount(lang_ids))
    )
    result = dict(models)
    for lang, indices in zip(encoded_langs.dictionary.to_pylist(), groups):
        gram_idx = indices[~is_context[indices]]
        context_idx = indices[is_context[indices]]
        result[lang] = CharacterModel(
            models[lang].shares.plus(keys[gram_idx], weights[gram_idx]),
            models[lang].backoffs.plus(keys[context_idx], weights[context_idx]),
        )
    return result


def missing_keys(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> np.ndarray:
    """Return the distinct keys needed to score `texts` that are not in any of `models`."""
    grams, _ = _distinct_grams(_encode_texts(texts, order)[0], order)
    spans = [
        grams[:, start:stop] for start in range(order) for stop in (order - 1, order)
    ]
    keys = np.sort(
        pa.array(np.concatenate([row_hashes(span) for span in spans])).unique()
    )
    for model in models:
        for lookup in (model.shares, model.backoffs):
            keys = keys[np.isnan(lookup.get(keys, np.nan))]
    return keys


def cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol by model and text, and each text's symbol count (0 if no letters)."""
    symbols, offsets, has_letter = _encode_texts(texts, order)
    grams, inverse = _distinct_grams(symbols, order)
    lengths = np.diff(offsets)
    bits = [
        np.add.reduceat(row[inverse], offsets[:-1])
        for row in -np.log2(chances(grams, models))
    ]
    return np.reshape(bits, (len(models), len(texts))) / lengths, lengths * has_letter


def chances(grams: np.ndarray, models: Sequence[CharacterModel]) -> np.ndarray:
    """Return P(last code point | preceding code points) for each model and row of `grams`."""
    result = np.full((len(models), len(grams)), 1 / _NUM_CODE_POINTS)
    for start in reversed(range(grams.shape[1])):
        keys, key_idx = np.unique(row_hashes(grams[:, start:]), return_inverse=True)
        contexts, context_idx = np.unique(
            row_hashes(grams[:, start:-1]), return_inverse=True
        )
        for probs, model in zip(result, models):
            probs *= model.backoffs.get(contexts, 1.0)[context_idx]
            probs += model.shares.get(keys, 0.0)[key_idx]
    return result


def _encode_texts(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as normalized code points, with `order - 1` spaces of padding around each.

    Return the symbols, the text offsets and a mask of the texts that contain a letter.
    """
    strings = texts.to_pylist()
    starts = lengths_to_offsets([len(string) + 1 for string in strings])[:-1]
    codes = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(codes)
    normalized = np.full(len(counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            normalized[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                chr(code).isalpha(),
            )
    symbols = normalized[codes]
    keep = symbols != _SPACE
    keep[1:] |= symbols[:-1] != _SPACE
    lengths = np.add.reduceat(keep, starts, dtype=np.int64)
    # Every non-empty text already ends in one space.
    padding = order - 1 - (lengths > 0)
    padded = np.insert(
        symbols[keep], lengths_to_offsets(lengths).repeat([order - 1, *padding]), _SPACE
    )
    return (
        padded,
        lengths_to_offsets(lengths + padding),
        np.logical_or.reduceat(is_letter[codes], starts),
    )


def _distinct_grams(symbols: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices mapping each position to its n-gram."""
    grams = sliding_windows(symbols, order)
    encoded = pa.array(row_hashes(grams)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(inverse))
    return np.ascontiguousarray(grams[unique_idx]), inverse


def _adjusted_counts(
    counts: DataFrame, filters: Sequence[Column], order: int
) -> DataFrame:
    """Return n-grams of every length, with their total frequency (`uses`) and a count per filter.

    Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
    """
    length = col("length")
    subset_counts = {
        f"count{subset}": when(condition, col("count")).otherwise(0)
        for subset, condition in enumerate(filters)
    }
    sums = [F.sum(name).alias(name) for name in ("uses", *subset_counts)]
    by_gram = counts.withColumns({"uses": col("count"), **subset_counts}).groupBy(
        "lang", "gram"
    )
    left_extensions = (
        by_gram.agg(*sums)
        .withColumn("length", explode(sequence(lit(1), lit(order))))
        .groupBy("lang", "length", right("gram", length + 1).alias("longer"))
        .agg(*sums)
    )
    adjusted = [
        F.sum(when(length == order, col(name)).otherwise(least(name, lit(1)))).alias(
            name
        )
        for name in subset_counts
    ]
    by_suffix = left_extensions.groupBy(
        "lang", "length", right("longer", length).alias("gram")
    )
    return by_suffix.agg(F.sum("uses").alias("uses"), *adjusted)


def _discount_stats(grams: DataFrame, subsets: range, order: int) -> pa.Table:
    """Collect the number of `grams` and each subset's size and discount, by language and length."""
    columns = [F.count("*").alias("grams")]
    for subset in subsets:
        count = col(f"count{subset}")
        # Ney's estimate, with one added to both counts so that it lies strictly between 0 and 1.
        n1 = count_if(count == 1) + 1
        n2 = count_if(count == 2) + 1
        columns.append((n1 / (n1 + 2 * n2)).alias(f"discount{subset}"))
        columns.append(count_if(count > 0).alias(f"seen{subset}"))
    stats = (
        grams.groupBy("lang", "length")
        .agg(*columns)
        .limit(MAX_LANGUAGES * order + 1)
        .toArrow()
    )
    if len(stats) > MAX_LANGUAGES * order:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    return stats


def _compute_weights(
    grams: DataFrame, discounts: DataFrame, subsets: range, order: int
) -> DataFrame:
    """Compute each n-gram's discounted probability and each context's backoff weight.

    A subset's weight is null if the n-gram or context does not occur in it.
    """
    # Window partitions stay small: a context has at most one row per letter of the alphabet.
    context_window = Window.partitionBy("lang", "context")
    probs, backoffs = [], []
    for subset in subsets:
        count = nullif(col(f"count{subset}"), lit(0))
        discount = col(f"discount{subset}")
        probs.append(
            ((count - discount) / F.sum(count).over(context_window)).alias(
                f"weight{subset}"
            )
        )
        backoffs.append(
            (F.max(discount) * F.count(count) / F.sum(count)).alias(f"weight{subset}")
        )
    joined = grams.join(broadcast(discounts), ["lang", "length"]).withColumn(
        "context", left("gram", col("length") - 1)
    )
    gram_weights = joined.select(
        "lang", "gram", lit(False).alias("is_context"), "uses", *probs
    )
    context_weights = joined.groupBy("lang", "context").agg(
        lit(True), F.sum("uses"), *backoffs
    )

    def hash_grams(reversed_grams: pa.Array) -> pa.Array:
        padded = reversed_grams.to_numpy(zero_copy_only=False).astype(f"<U{order}")
        return pa.array(row_hashes(padded.view(np.uint32).reshape(-1, order)[:, ::-1]))

    key = map_texts(hash_grams, reverse("gram"), "long")
    return gram_weights.union(context_weights).withColumn("key", key).drop("gram")


def _cutoff_magnitude(weights: DataFrame, capacity: int) -> int:
    """Return the first magnitude, descending, whose cumulative n-gram count exceeds `capacity`."""
    histogram = (
        weights.filter(~col("is_context")).groupBy("magnitude").count().collect()
    )
    for magnitude, num_grams in sorted(histogram, reverse=True):
        if (capacity := capacity - num_grams) < 0:
            return magnitude
    return 0
