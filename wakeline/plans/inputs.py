"""Input tables and models shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.learning import presets
from wakeline.learning.classifier import GearClassifier
from wakeline.learning.validation import Splitter, build_learning_table, refit_on_all
from wakeline.ledger import Ledger
from wakeline.operators.ensembles import expand_valid_scores
from wakeline.operators.feature_sets import BASIC, FeatureSet
from wakeline.operators.features import compute_vessel_features
from wakeline.operators.scaling import standardize
from wakeline.operators.splits import with_holdout, with_ordered_folds
from wakeline.sources.tables import fingerprint_tables, read_points, read_table
from wakeline.storage import Location
from wakeline.workspace import materialize


def build_all_features(
    spark: SparkSession, data_dir: str, features: FeatureSet = BASIC
) -> DataFrame:
    """Materialize the features of both point tables, with ``source``, ``ship`` and ``label``."""
    return materialize(compute_vessel_features(read_points(spark, data_dir), features))


def build_train_features(
    spark: SparkSession, data_dir: str, features: FeatureSet = BASIC
) -> DataFrame:
    """Materialize the same features as ``build_all_features``, for ``train_points`` only."""
    return materialize(
        compute_vessel_features(read_points(spark, data_dir, ["train"]), features)
    )


def build_labelled_folds(
    spark: SparkSession, data_dir: str, splitter: Splitter
) -> DataFrame:
    """Build the learning table from the labelled vessels' basic features."""
    return build_learning_table(
        build_train_features(spark, data_dir), BASIC.columns, splitter
    )


def build_standardized_folds(vessels: DataFrame) -> DataFrame:
    """Build the learning table from standardized basic features, with five folds in ID order."""
    return build_learning_table(
        standardize(vessels, BASIC.columns), BASIC.columns, with_ordered_folds
    )


def open_job_ledger(
    output: Location, data_dir: str, job_name: str, *table_names: str
) -> Ledger:
    """Open a job's ledger of completed work in ``output``, keyed by its input fingerprint."""
    fingerprint = fingerprint_tables(output.spark, data_dir, *table_names)
    return Ledger(output / "ledger").within(job_name, fingerprint)


def load_or_fit_classifier(folder: Location, data_dir: str) -> GearClassifier:
    """Load the classifier in ``folder``, first fitting it on all labelled vessels if missing."""
    if not folder.current():
        vessels = build_labelled_folds(folder.spark, data_dir, with_holdout)
        GearClassifier(refit_on_all(vessels, presets.HOLDOUT_EARLY_STOP), BASIC).save(
            folder
        )
    return GearClassifier.load(folder)


def read_valid_scores(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the valid rows of ``oof_scores`` or ``test_scores``, with one column per class."""
    return expand_valid_scores(read_table(spark, data_dir, table_name))
