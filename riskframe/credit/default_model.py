"""Logistic regression model that predicts whether an account defaults next month."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.credit.accounts import enrich_accounts, is_scorable
from riskframe.credit.schema import (
    AGE_BANDS,
    BILL_COLUMNS,
    INPUT_COLUMNS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
    TOTAL_COLUMNS,
)
from riskframe.functions.scores import predicted_class
from riskframe.metrics.confusion import confusion_cells, confusion_counts, with_accuracy
from riskframe.metrics.curves import ThresholdSweep
from riskframe.models.explain import rank_reason_contributions
from riskframe.models.families import logistic_regression
from riskframe.models.logistic_trials import cached_design
from riskframe.models.training import (
    build_assembler,
    check_class_counts,
    fit_classifier,
)
from riskframe.models.validation import Validation, validate_design, validate_logistic
from riskframe.operators.cleaning import require_columns
from riskframe.operators.splits import FOLDS, train_test_split
from riskframe.runtime.execution import in_parallel
from riskframe.sources.versions import OutputFolder, VersionedFolder

# Categorical codes are treated as numeric. The totals are collinear with the features they sum,
# so the model's probabilities are unique but its coefficients aren't.
FEATURES = (*INPUT_COLUMNS, *TOTAL_COLUMNS, "age_group_index")
# Features by reason code. Each total is grouped with its components, so each reason's contribution is unique.
REASONS = {
    "limit_bal": ("limit_bal",),
    "sex": ("sex",),
    "education": ("education",),
    "marriage": ("marriage",),
    "age": ("age", "age_group_index"),
    "statuses": STATUS_COLUMNS,
    "bills": (*BILL_COLUMNS, "total_bill"),
    "payments": (*PAYMENT_COLUMNS, "total_pay"),
}

_NO_PENALTY = [(0.0, 0.0)]


@dataclass(frozen=True)
class DefaultModel:
    """A fitted MLlib pipeline of age band indexer, feature assembler and logistic regression."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "DefaultModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not exist yet."""
        self.pipeline.save(path)

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``scorable``, ``margin`` (log odds), ``probability`` and ``prediction``.

        ``df`` is a batch or streaming DataFrame with the 23 raw input columns. Unscorable rows get null scores.
        """
        require_columns(df, INPUT_COLUMNS)
        predictions = self.pipeline.transform(
            enrich_accounts(df).withColumn("scorable", is_scorable(df))
        )
        margin = F.when(F.col("scorable"), vector_to_array("rawPrediction")[1])
        return (
            predictions.select(*keep, "scorable", margin.alias("margin"))
            .withColumn("probability", F.expr("1 / (1 + exp(-margin))"))
            .withColumn("prediction", predicted_class("probability"))
        )

    def feature_means(self, df: DataFrame) -> DataFrame:
        """Return one row with the mean of each feature over the scorable rows."""
        return self._features(df).agg(*(F.avg(name).alias(name) for name in FEATURES))

    def explain(
        self, df: DataFrame, keep: Sequence[str], means: Mapping[str, float]
    ) -> DataFrame:
        """Rank each scorable row's reason codes by their log-odds contribution relative to the feature ``means``."""
        weights = dict(
            zip(
                FEATURES,
                self.pipeline.stages[-1].coefficients.toArray().tolist(),
                strict=True,
            )
        )
        return rank_reason_contributions(
            self._features(df), keep, weights, means, REASONS
        )

    def _features(self, df: DataFrame) -> DataFrame:
        require_columns(df, INPUT_COLUMNS)
        return self.pipeline.stages[0].transform(
            enrich_accounts(df.filter(is_scorable(df)))
        )


class Experiment:
    """Model training and cross-validation on labelled, model-eligible accounts, split 80/20 by ``key``."""

    def __init__(self, labelled: DataFrame, key: str):
        band_counts = count_age_bands(labelled)
        self.n_rows = sum(band_counts.values())
        self._bands = build_age_band_indexer(band_counts)
        self.train, self.test = train_test_split(labelled, key)
        self._ranked_train = self._bands.transform(self.train)

    def fit(self) -> DefaultModel:
        """Fit the model on the full training set."""
        return self._model(
            fit_classifier(logistic_regression(), self._ranked_train, FEATURES)
        )

    def validate(self) -> Validation:
        """Cross-validate the model on the training set."""
        return validate_logistic(self._ranked_train, FEATURES, _NO_PENALTY)[0]

    def validate_and_fit(self) -> tuple[Validation, DefaultModel]:
        """Cross-validate and fit in parallel from a single scan.

        There are no hyperparameters to tune, so the final fit doesn't need to wait for cross-validation.
        """
        with cached_design(self._ranked_train, FEATURES) as design:
            check_class_counts(*design.class_counts([None, *range(FOLDS)])[0])
            jobs = [
                partial(validate_design, design, FEATURES, _NO_PENALTY),
                partial(logistic_regression().fit, design.examples()),
            ]
            (validation,), classifier = in_parallel(self.train.sparkSession, jobs)
        return validation, self._model(classifier)

    def _model(self, classifier: Transformer) -> DefaultModel:
        return DefaultModel(
            PipelineModel(
                [
                    self._bands,
                    build_assembler(FEATURES, handle_invalid="keep"),
                    classifier,
                ]
            )
        )


def count_age_bands(banded_accounts: DataFrame) -> dict[str, int]:
    """Count the accounts in each age band present in the data (at most seven)."""
    return dict(banded_accounts.groupBy("age_group").count().collect())


def build_age_band_indexer(band_counts: Mapping[str, int]) -> StringIndexerModel:
    """Build an indexer that numbers the age bands from 0 by descending frequency.

    Ties go to the younger band. Unseen bands get the next index.
    """
    labels = sorted(
        band_counts, key=lambda band: (-band_counts[band], AGE_BANDS.index(band))
    )
    return StringIndexerModel.from_labels(
        labels, "age_group", "age_group_index", handleInvalid="keep"
    )


def load_or_train_model(
    folder: VersionedFolder, labelled: DataFrame, key: str
) -> DefaultModel:
    """Load the model in ``folder``. If none exists, first fit one on the training split of ``labelled`` and save it."""
    return DefaultModel.load(
        folder.publish_once(lambda path: Experiment(labelled, key).fit().save(path))
    )


def score_test_set(model: DefaultModel, test_df: DataFrame, key: str) -> DataFrame:
    """Return the key, ``label``, ``probability`` and ``prediction`` for each test row."""
    return model.score(test_df, [key, "label"]).drop("scorable", "margin")


def evaluate(
    test_scores: DataFrame, outputs: OutputFolder, resume: bool = False
) -> DataFrame:
    """Write the confusion matrix and the PR and ROC curves for stored test scores, and return one row of metrics.

    With ``resume``, outputs completed by an earlier run are skipped.
    """
    scored = test_scores.withColumnRenamed("probability", "score")
    counts = confusion_counts(scored)
    sweep = ThresholdSweep(scored)
    reports = {
        "confusion_matrix": confusion_cells(counts),
        "pr_curve": sweep.pr_curve(),
        "roc_curve": sweep.roc_curve(),
    }
    pending = [name for name in reports if not (resume and outputs[name].versions())]
    in_parallel(
        outputs.spark, [partial(outputs[name].write, reports[name]) for name in pending]
    )
    metrics = with_accuracy(counts).selectExpr(
        "n AS n_test",
        "fn + tp AS n_defaults",
        "majority_rate",
        "tn",
        "fp",
        "fn",
        "tp",
        "accuracy",
    )
    return metrics.withColumn("auc", sweep.separation().select("auc").scalar())
