"""Queries for price model features, coefficients and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.model import evaluation, features, validation
from wattledger.model.price_model import fit_price_model
from wattledger.plans.dataset import EnergyData
from wattledger.plans.training import save_robust_model
from wattledger.queries.support import create_scratch_store
from wattledger.schemas import STATE_MONTH
from wattledger.scratch import materialize
from wattledger.sources.store import Store


def _materialize_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(EnergyData.at(spark, data_dir).facts, "facts")


def _materialize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        features.assign_train_test_folds(EnergyData.at(spark, data_dir).facts), "split"
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features for each state-month and save the feature order."""
    facts = _materialize_facts(spark, data_dir)
    feature_order = create_scratch_store(spark, "features").write(
        "feature_order", features.feature_order(facts)
    )
    return features.encode_features(facts, feature_order)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold assignment and test-set flag for each state-month."""
    split_df = features.assign_train_test_folds(EnergyData.at(spark, data_dir).facts)
    return split_df.select(*STATE_MONTH, "fold", "is_test")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel, population and state coefficients for the four price targets."""
    return fit_price_model(_materialize_split(spark, data_dir)).coefficients()


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted prices by state, month and sector."""
    split_df = _materialize_split(spark, data_dir)
    return evaluation.actual_vs_predicted(fit_price_model(split_df).predict(split_df))


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative error and log error of each holdout prediction."""
    return evaluation.holdout_errors(actual_vs_predicted(spark, data_dir))


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log error histograms for the test set and the full dataset."""
    return evaluation.error_histograms(actual_vs_predicted(spark, data_dir))


def error_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction error by price band."""
    return evaluation.error_by_price_band(actual_vs_predicted(spark, data_dir))


def cross_validated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation to measure how holdout metrics vary across folds."""
    return validation.cross_validated_metrics(_materialize_split(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year using a model trained on all earlier years."""
    return validation.yearly_backtest(_materialize_facts(spark, data_dir))


def robust_price_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the outlier-robust model with the baseline, saving it to `output` if given."""
    store = Store.at(spark, output) if output else create_scratch_store(spark, "robust")
    return save_robust_model(EnergyData.at(spark, data_dir).facts, store)
