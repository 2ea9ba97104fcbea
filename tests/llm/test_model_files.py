"""Tests that saving and loading a model preserves its predictions. The phone number is synthetic."""

import pyarrow as pa

from riskframe.llm.model_files import load_language_model, load_tagger, save_model
from riskframe.llm.pii.tagger import tag_texts
from tests.llm.made_up import SYLLABLES, generate_text


def test_language_model_round_trip(spark, language_model, tmp_path):
    save_model(spark, language_model, path := str(tmp_path / "languages.npz"))
    inputs = pa.array(
        [generate_text(1, 9, language) for language in SYLLABLES], pa.binary()
    ), pa.array([True] * 3)
    assert load_language_model(spark, path).predict(*inputs) == language_model.predict(
        *inputs
    )


def test_tagger_round_trip(spark, tagger, tmp_path):
    save_model(spark, tagger, path := str(tmp_path / "tagger.npz"))
    assert tag_texts(load_tagger(spark, path), ["ka (212) 555-0142 lo"]) == [
        [("phone", 3, 17)]
    ]
