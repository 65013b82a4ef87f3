"""Language identification by choosing the character model with the lowest cross-entropy.

A text is rejected if its cross-entropy under that model is much higher than that of held-out texts
in the same language. The threshold is calibrated by five-fold cross-validation over all labelled
texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    shiftleft,
    spark_partition_id,
    sqrt,
    try_divide,
    try_element_at,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.llm.batches import (
    SLICE_BYTES,
    map_texts,
    lengths_to_offsets,
    share,
    slice_texts,
)
from wattledger.llm.kneser_ney import (
    CharacterModel,
    LanguageModels,
    count_grams,
    cross_entropies,
    estimate_each,
    extend_models,
    missing_keys,
)
from wattledger.llm.tables import (
    pack_input_columns,
    deliver,
    stored,
    materialize_with_row_id,
    text_or_empty,
)

UNDETERMINED = "und"
_NUM_FOLDS = 5
# Prior standard deviation of the excess entropy: per-symbol surprisal varies by about its mean.
_PRIOR_SPREAD = 1.0
# Above roughly this many symbols, variation between topics outweighs sampling noise.
_STABLE_ENTROPY_SYMBOLS = 1_000
_PREDICTION_SCHEMA = (
    "struct<lang: string, entropy: double, posterior: double, symbols: long>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier that rejects texts whose excess cross-entropy is above `limit`.

    `typical` holds each language's baseline cross-entropy. Languages without a baseline fall back
    to the `pooled` mean of all others.
    """

    models: LanguageModels
    order: int
    typical: dict[str, float] = field(default_factory=dict)
    limit: float = math.inf
    pooled: float | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its posterior `score`, its `cross_entropy` in bits, and `rejected`.

        Each prediction depends only on the row's full `text`, so other columns may be null and rows
        may repeat. A text that is null or has no letters is `und`, scores 0 and is rejected. If there
        are no models, all other texts are also `und`, but not rejected. Ties are broken by language
        name. Input columns are preserved unless an output column has the same name.
        """
        predictions = _with_predictions(docs, self.models, self.order)
        prediction = col("verdict")
        excess = _excess_entropy(prediction, self.typical, self.pooled)
        is_outlier = coalesce(excess > self.limit, lit(False))
        return deliver(
            predictions,
            lang_pred=coalesce(prediction["lang"], lit(UNDETERMINED)),
            score=coalesce(prediction["posterior"], lit(0.0)),
            cross_entropy=prediction["entropy"],
            rejected=(prediction["symbols"] == 0) | is_outlier,
        )


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    reject_rate: float = 0.001,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row that has a `lang` and a letter, including duplicates.

    About `reject_rate` of unseen texts in a known language will be rejected. The threshold follows
    Student's t at every sample size, so it widens smoothly as the calibration set shrinks. That set
    consists of the texts classified correctly in cross-validation. If it is empty, there is no
    baseline cross-entropy, and only texts without letters are rejected.

    The models keep every n-gram of up to `order` characters. At most `max_grams` are broadcast,
    at up to about 32 bytes each. The rest are joined to the texts, which adds shuffles but does
    not affect the results.
    """
    if order < 2 or not 0 < reject_rate < 1:
        raise InputError("order must be at least 2, and reject_rate between 0 and 1")
    # Assign folds by text hash so duplicates cannot leak between training and held-out data.
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"),
        pmod(xxhash64(text_or_empty()), lit(_NUM_FOLDS)).alias("fold"),
        text_or_empty().alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = stored(count_grams(labelled_df, order), "grams")
    filters = [lit(True), *(col("fold") != fold for fold in range(_NUM_FOLDS))]
    models, *cv_models = estimate_each(counts, filters, order, max_grams)
    fold_predictions = [
        _with_predictions(
            labelled_df.filter(col("fold") == fold), fold_models, order
        ).select("row.lang", "verdict")
        for fold, fold_models in enumerate(cv_models)
    ]
    calibration_df = stored(
        reduce(DataFrame.union, fold_predictions).filter("verdict.lang = lang"), "trial"
    )
    return LanguageIdentifier(models, order, *_calibrate(calibration_df, reject_rate))


def _with_predictions(docs: DataFrame, models: LanguageModels, order: int) -> DataFrame:
    """Pack the input columns and add each text's language prediction as `verdict`."""
    if models.rest is not None:
        return _with_predictions_by_join(docs, models, order)
    models_bc = share(docs.sparkSession, models.common)
    prediction = map_texts(
        lambda texts: _predict_languages(texts, models_bc.value, order),
        text_or_empty(),
        _PREDICTION_SCHEMA,
    )
    return pack_input_columns(docs, verdict=prediction)


def _with_predictions_by_join(
    docs: DataFrame, models: LanguageModels, order: int
) -> DataFrame:
    """Add predictions block by block, joining in the required weights that are not broadcast."""
    models_bc = share(docs.sparkSession, models.common)

    def find_missing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in batch["block"].unique():
                texts = batch["text"].filter(pc.equal(batch["block"], block_id))
                keys = missing_keys(texts, list(models_bc.value.values()), order)
                yield pa.record_batch(
                    {"asker": pa.repeat(block_id, len(keys)), "key": keys}
                )

    def predict_block(block: pa.Table, weights: pa.Table) -> pa.Table:
        block_models = (
            extend_models(models_bc.value, weights) if len(weights) else models_bc.value
        )
        predictions = _predict_languages(
            block["text"].combine_chunks(), block_models, order
        )
        return pa.table({"serial": block["serial"], "verdict": predictions})

    rows = materialize_with_row_id(
        pack_input_columns(docs, block=_block_id()), "serial", "blocks"
    )
    texts = rows.select("serial", "block", "row.text").withColumn(
        "text", text_or_empty()
    )
    block_weights = texts.mapInArrow(find_missing_keys, "asker long, key long").join(
        models.rest, "key"
    )
    blocks = texts.groupBy("block").cogroup(block_weights.groupBy("asker"))
    predictions = blocks.applyInArrow(
        predict_block, f"serial long, verdict {_PREDICTION_SCHEMA}"
    )
    return rows.join(stored(predictions, "verdicts"), "serial").select("row", "verdict")


def _block_id() -> Column:
    """Return an ID that groups consecutive rows into blocks of about `SLICE_BYTES` of text."""

    @arrow_udf("long")
    def assign_local_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offsets = [0]
        for sizes in batches:
            offsets = offsets[-1] + lengths_to_offsets(sizes.to_numpy())
            yield pa.array(offsets[:-1] // SLICE_BYTES)

    partition_offset = shiftleft(spark_partition_id().cast("long"), 32)
    return partition_offset + assign_local_ids.asNondeterministic()(
        octet_length(text_or_empty()) + 1
    )


def _predict_languages(
    texts: pa.Array, models: dict[str, CharacterModel], order: int
) -> pa.Array:
    languages = list(models)
    entropies, symbol_counts = cross_entropies(texts, list(models.values()), order)
    if not languages:
        entropies = np.zeros((1, len(texts)))
    min_entropy = entropies.min(axis=0)
    is_unknown = (symbol_counts == 0) | (not languages)
    posterior = 1 / np.exp2((min_entropy - entropies) * symbol_counts).sum(axis=0)
    columns = {
        "lang": pa.array(languages, pa.string()).take(
            pa.array(entropies.argmin(0), mask=is_unknown)
        ),
        "entropy": pa.array(min_entropy, mask=is_unknown),
        "posterior": pa.array(posterior, mask=is_unknown),
        "symbols": pa.array(symbol_counts),
    }
    return pa.record_batch(columns).to_struct_array()


def _excess_entropy(
    prediction: Column, baselines: dict[str, float], pooled: float | None
) -> Column:
    """Return the cross-entropy above baseline, scaled so its variance is independent of length."""
    baseline_map = map_from_arrays(lit(list(baselines)), lit(list(baselines.values())))
    baseline = try_element_at(
        baseline_map.cast("map<string, double>"), prediction["lang"]
    )
    expected = coalesce(baseline, lit(pooled))
    scale = sqrt(
        try_divide(lit(1), prediction["symbols"]) + 1 / _STABLE_ENTROPY_SYMBOLS
    )
    return (try_divide(prediction["entropy"], expected) - 1) / scale


def _calibrate(
    calibration_df: DataFrame, reject_rate: float
) -> tuple[dict[str, float], float, float | None]:
    """Return the baseline cross-entropies, the rejection threshold and the pooled cross-entropy.

    The threshold is the larger of the empirical quantile and the scaled Student's t quantile.
    """
    mean = F.sum(col("verdict.entropy") * col("verdict.symbols")) / F.sum(
        "verdict.symbols"
    )
    baselines = dict(calibration_df.groupBy("lang").agg(F.round(mean, 6)).collect())
    (pooled,) = calibration_df.agg(F.round(mean, 6)).first()
    if pooled is None:
        return baselines, math.inf, pooled
    excess = F.round(_excess_entropy(col("verdict"), baselines, pooled), 2)
    # Bins of width 0.01 allow an exact quantile and keep the histogram small at any input size.
    histogram = calibration_df.groupBy(least(excess, lit(1_000.0))).count().collect()
    values, counts = np.reshape(sorted(histogram), (-1, 2)).T
    quantile = (
        values[np.searchsorted(np.cumsum(counts), (1 - reject_rate) * counts.sum())]
        + 0.01
    )
    # Each baseline costs one degree of freedom. The prior adds one and keeps the variance above 0.
    dof = counts.sum() - len(baselines) + 1
    stddev = math.sqrt((counts @ values**2 + _PRIOR_SPREAD**2) / dof)
    return (
        baselines,
        float(max(quantile, stddev * _student_t_critical_value(reject_rate, dof))),
        pooled,
    )


def _student_t_critical_value(tail_prob: float, dof: float) -> float:
    """Return the value that Student's t exceeds with probability `tail_prob`."""
    # With t = sqrt(dof) * tan(angle), the density is proportional to cos(angle) ** (dof - 1).
    max_angle = min(math.pi / 2, 12 / math.sqrt(dof))
    angles = np.linspace(max_angle, -max_angle, 100_001)
    cumulative_mass = np.cumsum(np.cos((angles[:-1] + angles[1:]) / 2) ** (dof - 1))
    angle = np.interp(
        tail_prob * cumulative_mass[-1], np.append(0, cumulative_mass), angles
    )
    return math.sqrt(dof) * math.tan(angle)
