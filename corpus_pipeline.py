"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last preserve the input columns and recompute ``n_chars`` when they modify the text. Passthrough columns
may have any name and value, and every stage accepts an empty DataFrame. Texts are never truncated, and rows
with null or duplicate ids are processed like any other document.

Usage: ``python corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.jobs import PACKING_PLAN, PACKING_TOKENIZER
from riskframe.llm.language import has_letter, identify_languages, train_language_model
from riskframe.llm.packing import pack_documents
from riskframe.llm.pii.detection import redact_personal_data, train_tagger
from riskframe.llm.repeats import remove_duplicate_substrings
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.llm.tokenization import get_tokenizer_path
from riskframe.runtime.files import remove_owned_dir
from riskframe.runtime.session import build_session
from riskframe.runtime.workspace import (
    eager_shuffle_cleanup,
    materialize_step,
    create_scratch_dir,
)
from riskframe.sources.tables import read_table
from riskframe.sources.versions import OutputFolder

# Below 0.5 so that a text mixing two known languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language model is trained on documents with a ``lang`` label and applied to all documents. If none
    is labelled, every document containing a letter is kept. Duplicate rows are either all kept or all
    dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    scored = identify_languages(_alias_passthrough_columns(docs, "text"), model)
    return _restore_column_names(
        scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs, "text"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and ties are broken by row hash. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of at least 200 bytes, and drop documents left empty.

    Null and empty input texts are unchanged. Duplicate rows of at least that length are all dropped.
    """
    deduped = remove_duplicate_substrings(
        _alias_passthrough_columns(docs, "doc_id", "text"),
        min_bytes=200,
        whole_characters=True,
    )
    is_unchanged = F.size("removed_spans") == 0
    retained = deduped.filter(is_unchanged | (F.octet_length("kept") > 0))
    retained = retained.withColumn(
        "text",
        F.when(is_unchanged, F.col("text")).otherwise(F.col("kept").cast("string")),
    )
    return _recompute_n_chars(_restore_column_names(retained, docs, "doc_id", "text"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with placeholders.

    Overlapping matches share one placeholder. All rows are kept, including duplicates, and null and empty
    texts are unchanged.
    """
    return _recompute_n_chars(redact_personal_data(docs, train_tagger(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end token.
    """
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_PLAN)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_dir = None
    for _, stage in STAGES:
        previous_dir = stage_dir
        stage_dir = create_scratch_dir(spark)
        docs = materialize_step(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            remove_owned_dir(spark, previous_dir)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under its name in ``output_dir``.

    Only complete checkpoints are used, so an interrupted run resumes from the first stage without one.
    Checkpoints aren't validated against the input, so use a new ``output_dir`` for different documents.
    """
    outputs = OutputFolder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not outputs[name].versions():
            result = stage(spark, docs, sf_dir)
            with eager_shuffle_cleanup(spark):
                outputs[name].write(result)
        docs = outputs[name].read()
    return docs


def build_stage_report(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Report ``n_documents`` and ``n_bytes`` for the input and after each text stage.

    Requires a completed ``run_with_checkpoints`` in ``output_dir``.
    """
    outputs = OutputFolder(spark, output_dir)
    tables = {"input": read_table(spark, sf_dir, "documents")} | {
        name: outputs[name].read() for name, _ in STAGES[:-1]
    }
    totals = F.count("*").alias("n_documents"), F.coalesce(
        F.sum(F.octet_length("text")), F.lit(0)
    ).alias("n_bytes")
    stage_stats = [
        docs.agg(F.lit(step).alias("step"), F.lit(name).alias("stage"), *totals)
        for step, (name, docs) in enumerate(tables.items())
    ]
    return reduce(DataFrame.union, stage_stats).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the stage report. ``argv`` defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; give it again to resume",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    run_with_checkpoints(spark, args.data, args.output)
    build_stage_report(spark, args.data, args.output).show(truncate=False)


def _alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Alias passthrough columns by position to avoid name collisions with columns that an operator adds."""
    return docs.toDF(*_get_column_aliases(docs, input_cols))


def _restore_column_names(
    result: DataFrame, docs: DataFrame, *input_cols: str
) -> DataFrame:
    return result.select(*_get_column_aliases(docs, input_cols)).toDF(*docs.columns)


def _get_column_aliases(docs: DataFrame, input_cols: tuple[str, ...]) -> list[str]:
    return [
        name if name in input_cols else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


if __name__ == "__main__":
    main()
