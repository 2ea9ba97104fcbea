"""Parse and filter the scores logged by external models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scores import class_probability, predicted_class

CHAMPION_MODEL = "scorecard"
CHALLENGER_MODEL = "challenger"


def with_score(score_log: DataFrame) -> DataFrame:
    """Add ``label``, ``score`` and ``prediction`` as doubles, each null where the log has no valid value."""
    scored = score_log.withColumns(
        {
            "label": F.col("defaulted").cast("double"),
            "score": class_probability("probability"),
        }
    )
    return scored.withColumn("prediction", predicted_class("score"))


def valid(score_log: DataFrame) -> DataFrame:
    """Filter to rows with a score in [0, 1], labelled or not."""
    return with_score(score_log).filter(F.col("score").isNotNull())


def usable(score_log: DataFrame) -> DataFrame:
    """Filter to rows usable for model evaluation: those with a valid score and a known outcome."""
    return valid(score_log.filter(F.col("defaulted").isin(0, 1)))
