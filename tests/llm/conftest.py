"""Fixtures for the corpus tests."""

import pytest

from riskframe.llm.jobs import BYTE_PAIR_RANKS, PACKING_TOKENIZER
from riskframe.llm.language import LanguageModel, train_language_model
from riskframe.llm.pii.network import BiLstmCrf
from riskframe.llm.pii.training import LabelledText, train_network
from riskframe.llm.tokenization import get_tokenizer_path
from riskframe.runtime.workspace import create_local_df
from tests.helpers import run_duckdb_query
from tests.llm.made_up import SYLLABLES, generate_text


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return get_tokenizer_path(BYTE_PAIR_RANKS)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> dict[int, str]:
    return dict(
        run_duckdb_query(
            small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
        .to_pandas()
        .itertuples(False)
    )


@pytest.fixture(scope="session")
def language_model(spark) -> LanguageModel:
    rows = [
        (generate_text(seed, 3 + seed, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return train_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="session")
def tagger() -> BiLstmCrf:
    return train_network(
        LabelledText(generate_text(seed, 60, language), [])
        for language in SYLLABLES
        for seed in range(50)
    )
