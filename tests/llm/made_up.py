"""Synthetic test texts. The edge cases and malformed values are intentional."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime.workspace import create_local_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ten sur pa the wor nd ing".split(),
    "bb": "zü sch ein keit ber ach tz ge ung ö".split(),
    "cc": "да ко ли про ст ен ие жу ми ра".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "a\x00b \x1c\x1f \x85 \xa0 \u2028 \u3000 end",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 \u0301 \ufeff",
    "漢字かな交じり文 🙂🙂 👩‍👩‍👧 \U0010ffff",
    "it's I'LL we'd <|endoftext|>  \n\n  trailing   ",
    "line\nline\n\n \nline\r\nline",
    "la " * 300,
]
# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMN_NAMES = "key _key _KEY_ _fields _place _runs _slot _shard label pool run runs anchor start first a.b".split()


def generate_text(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate sentences of synthetic words, different for each seed."""
    rng = random.Random(f"{language}{seed}")
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        token + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for token in tokens
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
