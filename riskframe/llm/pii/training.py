"""Train the PII tagger from labelled spans, using short snippets of a bounded sample of texts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np

from riskframe.llm.batches import lengths_to_offsets
from riskframe.llm.pii.augmentation import generate_synthetic_value
from riskframe.llm.pii.network import (
    OUTSIDE_TAG,
    BiLstmCrf,
    loss_and_gradients,
    init_network,
)
from riskframe.llm.pii.patterns import PII_KINDS, Span
from riskframe.llm.pii.tagger import N_SYMBOLS, encode_symbols, spans_to_tags

# (prefix, suffix) pairs that can surround an injected synthetic value.
_CONTEXT_DELIMITERS = (
    *[(" ", "")] * 8,
    ("\n", ""),
    (" ", "."),
    (" ", ","),
    (" ", "!"),
    (": ", ""),
    (" <", ">"),
    (' "', '"'),
)


@dataclass(frozen=True)
class TrainingSettings:
    """Network and Adam hyperparameters. ``planted_share`` is the fraction of snippets augmented with synthetic values."""

    embedding_size: int = 8
    hidden_size: int = 12
    steps: int = 600
    batch_size: int = 20
    snippet_length: int = 80
    learning_rate: float = 0.04
    planted_share: float = 0.7
    seed: int = 0


class LabelledText(NamedTuple):
    """A text and all of its PII spans."""

    text: str
    spans: Sequence[Span]


def train_network(
    examples: Iterable[LabelledText], settings: TrainingSettings = TrainingSettings()
) -> BiLstmCrf:
    """Train with Adam to maximise the likelihood of the labelled tags. Deterministic for the same examples and settings."""
    sampler = _SnippetSampler(examples, settings)
    network = init_network(
        N_SYMBOLS,
        len(PII_KINDS),
        settings.embedding_size,
        settings.hidden_size,
        settings.seed,
    )
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        symbols, tags = np.stack(
            [sampler.draw() for _ in range(settings.batch_size)], axis=2
        )
        _, gradients = loss_and_gradients(network, symbols, tags)
        clip_scale = 5 / max(
            5, sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
        )
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - (step - 1) / settings.steps)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * gradient) - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network


class _SnippetSampler:
    """Samples random training snippets as two-row arrays: symbols in row 0 and tags in row 1."""

    def __init__(self, examples: Iterable[LabelledText], settings: TrainingSettings):
        self._length = settings.snippet_length
        self._planted_share = settings.planted_share
        self._random = Random(settings.seed)
        padding = _encode_example(" " * self._length, ())
        encoded_texts = [_encode_example(f"{text} ", spans) for text, spans in examples]
        self._all = np.concatenate([padding, *encoded_texts, padding], axis=1)
        self._bounds = (
            self._length
            + lengths_to_offsets([encoded.shape[1] for encoded in encoded_texts] or [0])
        ).tolist()
        self._span_starts = np.flatnonzero(self._all[1] % 2).tolist()

    def draw(self) -> np.ndarray:
        """Sample a random snippet. Labelled spans are rare, so a third of the samples are taken around one."""
        rng = self._random
        if self._span_starts and rng.random() < 1 / 3:
            centre = rng.choice(self._span_starts)
        else:
            text_index = rng.randrange(len(self._bounds) - 1)
            centre = rng.randint(self._bounds[text_index], self._bounds[text_index + 1])
        start = centre - rng.randrange(self._length * 2 // 3)
        snippet = self._all[:, start : start + self._length].astype(np.intp)
        if rng.random() < self._planted_share:
            snippet = self._plant(snippet)
        # A value truncated at a snippet boundary may look like an ordinary word, so replace it with padding spaces.
        is_in_span = snippet[1] != OUTSIDE_TAG
        is_truncated = (
            np.logical_and.accumulate(is_in_span)
            | np.logical_and.accumulate(is_in_span[::-1])[::-1]
        )
        snippet[:, is_truncated] = [[ord(" ")], [OUTSIDE_TAG]]
        return snippet

    def _plant(self, snippet: np.ndarray) -> np.ndarray:
        """Inject synthetic values after a word, often several in a row because the regex patterns mishandle that case."""
        rng, (symbols, tags) = self._random, snippet
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            (kind, value), (prefix, suffix) = generate_synthetic_value(rng), rng.choice(
                _CONTEXT_DELIMITERS
            )
            if text and len(text + prefix + value + suffix) > self._length - 5:
                break
            spans += (
                [Span(kind, len(text + prefix), len(text + prefix + value))]
                if kind
                else []
            )
            text += prefix + value + suffix
        word_boundaries = np.flatnonzero((symbols == ord(" ")) & (tags == OUTSIDE_TAG))
        word_boundaries = word_boundaries[
            word_boundaries < self._length - len(text)
        ].tolist()
        insert_pos = rng.choice(word_boundaries or [0])
        synthetic = _encode_example(text if word_boundaries else f"{text} ", spans)
        return np.concatenate(
            [snippet[:, :insert_pos], synthetic, snippet[:, insert_pos:]], axis=1
        )[:, : self._length]


def _encode_example(text: str, spans: Sequence[Span]) -> np.ndarray:
    return np.array([encode_symbols(text), spans_to_tags(spans, len(text))], np.uint8)
