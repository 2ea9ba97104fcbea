"""Integration tests for the built-in corpus jobs on the sample tables."""

import hashlib
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from riskframe.llm import jobs, jobs_sql
from riskframe.llm.__main__ import main
from riskframe.llm.fingerprints import fingerprint_documents
from riskframe.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    count_plan_nodes,
    run_duckdb_query,
    get_query_plan,
)
from tests.llm import brute_force


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_url_verdicts_and_text_statistics_match_sql(spark, medium_dir):
    urls_df = jobs.url_verdicts(spark, medium_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(urls_df, medium_dir, jobs_sql.URL_PARTS_AND_RULES)
    assert_matches_sql(
        jobs.quality_verdicts(spark, medium_dir).drop("kept"),
        medium_dir,
        jobs_sql.TEXT_STATISTICS,
    )


def test_quality_verdicts_match_labels(spark, medium_dir):
    labelled_df = (
        jobs.quality_verdicts(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    labelled_df = labelled_df[labelled_df.n_words >= 50]
    assert (labelled_df.kept == (labelled_df.quality == 1)).mean() > 0.99


def test_predicts_held_out_languages_without_label_leakage(spark, medium_dir, tmp_path):
    docs_df = read_table(spark, medium_dir, "documents")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = jobs.predicted_languages(spark, medium_dir).toArrow()
    assert_rows_equal(jobs.predicted_languages(spark, str(tmp_path)), predictions)
    labelled_df = predictions.join(
        run_duckdb_query(medium_dir, "SELECT doc_id, lang FROM documents"), "doc_id"
    ).to_pandas()
    assert (labelled_df.lang_pred == labelled_df.lang)[
        labelled_df.held_out
    ].mean() > 0.98


def test_packing_preserves_all_tokens_with_minimal_padding(
    spark, small_dir, sample_texts, tokenizer_path
):
    packed_df = jobs.packed_pieces(spark, small_dir).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: len(tokenizer.encode(text).ids) + 1
        for doc_id, text in sample_texts.items()
    }
    assert packed_df.groupby("doc_id").length.sum().to_dict() == expected
    lengths = packed_df.groupby("sequence_id").length.sum()
    assert lengths.max() == 2048 and (~lengths.isin(jobs.PACKING_PLAN.tiers)).sum() <= 1


def test_bpe_round_trip_digests_match_tiktoken(
    spark, small_dir, sample_texts, ranks_path
):
    encode = brute_force.build_tiktoken_encoding(ranks_path).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert_rows_equal(jobs.byte_pair_round_trip(spark, small_dir), expected)


def test_pii_spans_include_all_valid_regex_matches(spark, small_dir, sample_texts):
    rows = jobs.personal_data_spans(spark, small_dir).collect()
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, actual_spans in rows:
        spans = brute_force.pii_spans(sample_texts[doc_id])
        expected_spans = [f"{pii_type}:{start}:{end}" for pii_type, start, end in spans]
        assert counts == [
            Counter(pii_type for pii_type, *_ in spans)[pii_type]
            for pii_type in brute_force.PII_PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans))
        assert [
            span for span in actual_spans.split(",") if span in expected_spans
        ] == expected_spans
        assert expected_spans or not actual_spans


def test_near_duplicate_components_match_brute_force(spark, small_dir, sample_texts):
    hashes = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    components = brute_force.components(
        hashes.values(), brute_force.close_pairs(hashes.values(), 2)
    )
    component_ids = {
        value: min(doc_id for doc_id in hashes if hashes[doc_id] in component)
        for component in components
        for value in component
    }
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in hashes.items()
    ]
    assert_rows_equal(jobs.near_duplicate_components(spark, small_dir), expected)


def test_substring_deduplication_matches_brute_force(spark, small_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            sample_texts.items(), brute_force.repeats(sample_texts.values(), 200)
        )
    ]
    assert_rows_equal(jobs.removed_repeats(spark, small_dir), expected)


def test_cli_writes_job_output(spark, small_dir, sample_texts, tmp_path):
    main(["document_shards", "--data", small_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / (tmp_path / "CURRENT").read_text()))
    assert_rows_equal(
        output_df.select("doc_id", "n_bytes"),
        [(doc_id, len(text.encode())) for doc_id, text in sample_texts.items()],
    )


def sketches(spark, data_dir):
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


@pytest.mark.parametrize(
    ("job", "python_steps"),
    [
        (sketches, 0),
        (jobs.quality_verdicts, 0),
        (jobs.document_shards, 0),
        (jobs.url_verdicts, 1),
    ],
)
def test_map_only_jobs_scan_once_without_shuffle(spark, small_dir, job, python_steps):
    plan = get_query_plan(job(spark, small_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)
    assert (
        len(re.findall(r"^\(\d+\) \w*(?:Python|Arrow|Pandas|RDD)", plan, re.MULTILINE))
        == python_steps
    )
