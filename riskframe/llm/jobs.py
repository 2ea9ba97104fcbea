"""Predefined jobs that each apply one corpus operator to a full table and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import quality
from riskframe.llm.byte_bpe import decode_ids, encode_texts
from riskframe.llm.columns import hex64, utf8_bytes
from riskframe.llm.language import identify_languages, train_language_model
from riskframe.llm.packing import PackingPlan, pack_documents
from riskframe.llm.pii.detection import find_personal_data, train_tagger
from riskframe.llm.pii.patterns import PII_KINDS
from riskframe.llm.repeats import remove_duplicate_substrings
from riskframe.llm.sharding import assign_shards
from riskframe.llm.simhash import find_near_duplicate_groups
from riskframe.llm.tokenization import get_tokenizer_path
from riskframe.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from riskframe.sources.tables import read_table

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_PLAN = PackingPlan(end_id=1, tiers=(128, 512, 2048))
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 512
N_FOLDS, HELD_OUT_FOLD = 4, 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, using the site rules and falling back to keyword matching."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules=SITE_RULES
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag the documents that pass the length, repetition and content rules."""
    # The base rules' metrics are reported for every document anyway, so only the content rules run in the cascade.
    verdicts = quality.apply_quality_rules(
        _read_texts(spark, data_dir), rules=quality.CONTENT_RULES
    )
    n_words = F.col("n_words")
    base_failed = quality.is_too_short(n_words) | quality.is_repetitive(
        F.col("n_repeat_words"), n_words
    )
    return quality.add_text_statistics(verdicts).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 128, 512 or 2048 tokens, and return the placement of each piece."""
    pieces = pack_documents(
        _read_texts(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_PLAN,
    )
    doc_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return pieces.select(
        *doc_columns, "sequence_id", "offset", "context_size", "step_id", "rank"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict the language of every document."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for auditing both steps."""
    ranks_path = get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    return decode_ids(
        encode_texts(_read_texts(spark, data_dir), ranks_path).drop("text"), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 512 shards by its id, and report its size in bytes."""
    sharded = assign_shards(_read_texts(spark, data_dir), ["doc_id"], N_SHARDS)
    return sharded.select("doc_id", "slot", "shard", _n_bytes("text").alias("n_bytes"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern-based matches."""
    docs = _read_texts(spark, data_dir)
    pattern_spans = F.filter("pii_spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, train_tagger(docs)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select(
        "doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and report removal counts and a digest of the remaining text."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        _n_bytes("text").alias("n_bytes"),
        (_n_bytes("text") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes(text: str) -> Column:
    return F.octet_length(utf8_bytes(text)).cast("long")
