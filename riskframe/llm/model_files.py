"""Save and load trained models as single small files on any Spark-accessible storage, so later runs can skip training."""

import dataclasses
import io

import numpy as np
from pyspark.sql import SparkSession

from riskframe.llm.language import LanguageModel
from riskframe.llm.pii.network import BiLstmCrf
from riskframe.runtime.files import require_literal_path, write_bytes


def save_model(
    spark: SparkSession, model: LanguageModel | BiLstmCrf, path: str
) -> None:
    """Write the model's arrays in NumPy's ``.npz`` format. The file must not already exist."""
    require_literal_path(path)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer,
        **(
            model._asdict()
            if isinstance(model, BiLstmCrf)
            else dataclasses.asdict(model)
        )
    )
    write_bytes(spark, path, buffer.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model written by ``save_model``."""
    arrays = _read_arrays(spark, path)
    return LanguageModel(
        **arrays
        | {name: arrays[name].tolist() for name in ("languages", "temperature")}
    )


def load_tagger(spark: SparkSession, path: str) -> BiLstmCrf:
    """Load a PII tagger written by ``save_model``."""
    return BiLstmCrf(**_read_arrays(spark, path))


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(io.BytesIO(spark.read.format("binaryFile").load(path).first().content))
    )
