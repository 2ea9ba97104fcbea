"""Train the PII tagger on a DataFrame, and detect and redact PII in DataFrames."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.llm.batches import (
    CHUNK_SIZE,
    make_chunked_udf,
    iter_chunk_slices,
    decoded,
    get_row_sizes,
)
from riskframe.llm.columns import utf8_bytes, text_or_empty, with_struct_fields
from riskframe.llm.pii.network import BiLstmCrf
from riskframe.llm.pii.patterns import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    is_valid_span,
    find_pattern_spans,
    find_candidate_ranges,
    reading_order,
)
from riskframe.llm.pii.tagger import tag_texts
from riskframe.llm.pii.training import LabelledText, TrainingSettings, train_network
from riskframe.llm.sampling import SAMPLE_BYTES, sample_texts

SAMPLE_ROWS = 2000

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "by_pattern": pa.bool_(),
}
# The prefilter scans texts in place in Spark's Arrow batch, so it needs no extra working memory.
_PREFILTER_CHUNK_SIZE = 16 * CHUNK_SIZE


def train_tagger(
    docs: DataFrame,
    text: str = "text",
    spans: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
    settings: TrainingSettings = TrainingSettings(),
    sample_bytes: int = SAMPLE_BYTES,
) -> BiLstmCrf:
    """Train the tagger on at most ``sample_rows`` distinct texts totalling at most ``sample_bytes``.

    ``spans`` names a label column: arrays of ``kind``, ``start`` and ``end`` structs. Null or incomplete
    labels and unknown kinds are skipped. If it is omitted, the regex patterns label the sample. If the
    input is empty, the tagger is trained on synthetic values only.
    """
    labels = as_column(spans) if spans else F.lit(None).cast(_SPANS_SCHEMA)
    training_df = docs.select(text_or_empty(text).alias("text"), labels.alias("spans"))
    sample = sample_texts(training_df, sample_rows, sample_bytes).collect()

    def to_labelled_text(content: str, raw_spans: Sequence | None) -> LabelledText:
        parsed_spans = (
            Span(span["kind"], span["start"], span["end"])
            for span in raw_spans or ()
            if span
        )
        valid_spans = [
            span for span in parsed_spans if span.kind in PII_KINDS and None not in span
        ]
        return LabelledText(
            content, valid_spans if spans else find_pattern_spans(content)
        )

    return train_network((to_labelled_text(*row) for row in sample), settings)


def find_personal_data(
    docs: DataFrame, tagger: BiLstmCrf, text: str = "text", into: str = "pii_spans"
) -> DataFrame:
    """Add the column ``into`` with the spans of email and IP addresses, card and phone numbers in each full text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``by_pattern``. All spans
    from the regex patterns are included. The tagger adds each valid span they don't fully cover, such as
    an IPv6 address, a national phone number or an obfuscated email address. Spans may overlap, and are
    ordered by start, then by kind.

    A null or empty text has no spans. Rows are tagged independently, with no shuffle or deduplication. An
    existing ``into`` column is replaced, and all others are preserved. Empty input gives empty output.
    """
    detect_udf = make_chunked_udf(
        docs.sparkSession,
        partial(_build_span_arrays, tagger),
        _SPANS_SCHEMA,
        _PREFILTER_CHUNK_SIZE,
    )
    return with_struct_fields(docs, F.struct(detect_udf(utf8_bytes(text)).alias(into)))


def redact_personal_data(
    docs: DataFrame, tagger: BiLstmCrf, text: str = "text"
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. A null text stays null, and all other data is unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            spans
            for chunk in _iter_prefiltered_chunks(texts)
            for spans in _detect_spans(tagger, chunk)
        ]
        return pa.array(map(_redact_spans, decoded(texts), spans_per_text), pa.string())

    redacted = make_chunked_udf(docs.sparkSession, redact, "string")(utf8_bytes(text))
    return with_struct_fields(
        docs, F.struct(F.when(as_column(text).isNotNull(), redacted).alias(text))
    )


def _build_span_arrays(tagger: BiLstmCrf, texts: pa.Array) -> pa.Array:
    def build_chunk_array(chunk: Sequence[str]) -> pa.Array:
        spans_per_text = [
            [(*span, by_pattern) for span, by_pattern in spans.items()]
            for spans in _detect_spans(tagger, chunk)
        ]
        return pa.array(spans_per_text, pa.list_(pa.struct(_SPAN_FIELDS)))

    return pa.concat_arrays(map(build_chunk_array, _iter_prefiltered_chunks(texts)))


def _iter_prefiltered_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode UTF-8 texts in size-bounded chunks. Texts with no prefilter match have no spans and become empty strings.

    Only matching texts count towards the chunk size, because a forward pass is expensive even for a few windows.
    """
    is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    for chunk in iter_chunk_slices(get_row_sizes(texts) * is_candidate, CHUNK_SIZE):
        candidates = iter(decoded(texts[chunk].filter(is_candidate[chunk])))
        yield [next(candidates) if matched else "" for matched in is_candidate[chunk]]


def _detect_spans(tagger: BiLstmCrf, texts: Sequence[str]) -> list[dict[Span, bool]]:
    """Return each text's sorted spans, each mapped to whether a regex pattern found it.

    Only valid spans are kept, so the tagger skips windows that can't contain one.
    """
    results = []
    candidate_ranges = [find_candidate_ranges(text) for text in texts]
    for text, tagged_spans in zip(texts, tag_texts(tagger, texts, candidate_ranges)):
        spans, covered = dict.fromkeys(find_pattern_spans(text), True), bytearray(
            len(text)
        )
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        spans |= {
            span: False
            for span in tagged_spans
            if 0 in covered[span.start : span.end] and is_valid_span(text, span)
        }
        results.append({span: spans[span] for span in sorted(spans, key=reading_order)})
    return results


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
