"""Tests for the pipeline from raw documents to packed sequences. All addresses and numbers are synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, SYLLABLES, generate_text

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
LONG = generate_text(1, 160_000)
TWIN = generate_text(2, language="bb")
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "aa"),
    (None, "ka a@b.cc lo", None),
    (4, LONG, "aa"),
    *[(5, TWIN, "bb")] * 2,
]


def create_docs_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, None, None if row[1] is None else len(row[1])) for row in rows],
        DOCS_SCHEMA,
    )


def with_conflicting_columns(docs):
    names = [
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "lang_pred",
        "kept",
        "removed_spans",
        "fingerprint",
        "column_0",
    ]
    return docs.coalesce(2).withColumns({name: F.lit(name) for name in names})


def test_packed_tokens_reflect_all_pipeline_stages(spark, tmp_path, tokenizer_path):
    texts = [
        (generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(10, 30)
    ]
    clean_rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    passage, first, second, third = (generate_text(seed, 60) for seed in range(4))
    dirty_rows = [
        (100, "12 34 !!", "aa"),
        (101, clean_rows[0][1].upper(), "aa"),
        (102, f"{first}[{passage}]", "aa"),
        (103, f"{second}({passage})", None),
        (104, f"{third} jo@mail.example.com ka", "aa"),
    ]
    create_docs_df(spark, [*clean_rows, *dirty_rows]).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows} | {
        102: f"{first}[]",
        103: f"{second}()",
        104: f"{third} [EMAIL] ka",
    }

    ordered_token_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"]
    )
    packed_df = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .agg(ordered_token_ids)
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert_rows_equal(
        packed_df,
        [
            (doc_id, [*reference_tokenizer.encode(text).ids, 1])
            for doc_id, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("language_id", EDGE_CASE_ROWS[2:]),
        ("simhash_near_dedup", [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[2:5]]),
        ("suffix_array_dedup", EDGE_CASE_ROWS[:4]),
        (
            "pii",
            [*EDGE_CASE_ROWS[:2], (None, "ka [EMAIL] lo", None), *EDGE_CASE_ROWS[3:]],
        ),
    ],
)
def test_stages_preserve_all_columns_for_edge_case_rows(spark, stage, expected):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    result = STAGES[stage](spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result, with_conflicting_columns(create_docs_df(spark, expected)))


def test_packing_stage_includes_all_edge_case_rows(spark):
    pieces_df = STAGES["packing"](
        spark, with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS)), "unused"
    )
    assert_rows_equal(
        pieces_df.filter("start = 0").select("doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS],
    )


def test_language_stage_drops_only_documents_without_words_when_unlabelled(spark):
    filtered_df = STAGES["language_id"](
        spark, create_docs_df(spark, [(1, "word", None), (2, "12", None)]), "unused"
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    create_docs_df(spark, [(1, "ka lo", None), (2, "12", None)]).coalesce(
        1
    ).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")

    def fail_while_writing(spark, docs, sf_dir):
        return docs.filter(
            F.assert_true(F.col("doc_id") < 0, "stopped on purpose").isNull()
        )

    first_stage = corpus_pipeline.STAGES[0]
    last_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("packing", fail_while_writing)]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("language_id", fail_while_writing), last_stage]
    )
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    assert "language_id" in capsys.readouterr().out
    assert_rows_equal(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir).select(
            "doc_id", "start"
        ),
        [(1, 0)],
    )
    assert_rows_equal(
        corpus_pipeline.build_stage_report(spark, data_dir, output_dir),
        [(0, "input", 2, 7), (1, "language_id", 1, 5)],
    )
