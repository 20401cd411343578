"""The toxicity model: word and character inputs to a recurrent network, and how it is trained.

Each word enters the network as its own embedding beside the maximum over the embeddings of its
character n-grams, so unseen spellings of a known insult are still recognized. A text is read in
overlapping windows. Its score weighs its worst window, the number of toxic windows and its length,
since a word that is only sometimes an insult means little once and much when it recurs.

Labels say only that a text is toxic somewhere, so each training step learns from the window of each
text that scores highest. To get started, embeddings carry their feature's log odds where those are
significant, and the first steps take the window with the highest odds.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from masthead.llm import recurrent
from masthead.llm.adam import Adam, Weights
from masthead.llm.arrays import (
    sizes_to_offsets,
    hash_strings,
    hash_char_ngrams,
    concat_ranges,
    reduce_segments,
    find_run_offsets,
    split_words,
)

GRAM_ORDERS = (3, 4, 5)
PREFIX_ORDERS = (6, 7, 8, 9)
OUTER_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"

# Log odds count in part from the first of these z-scores, and in full from the second. Up to
# the floor they are put down to topic or language.
SIGNIFICANT_Z = 4.0, 6.0
LOG_ODDS_FLOOR = 1.0

# Each toxic text is also shown inside a clean one, with this weight, so that length hides nothing.
DILUTED_WEIGHT = 0.1

_WINDOWS_PER_BATCH = 256
_WORDS_PER_BATCH = 20_000
_NEWTON_STEPS = 25
_UNKNOWN = 0


@dataclass(frozen=True)
class NetworkConfig:
    """The model's sizes and its training schedule.

    Attributes:
        window: The words in a window.
        stride: The words from one window's start to the next; less than ``window``.
        embedding: The length of a word's vector, and of its characters' vector.
        hidden: The length of each direction's state.
        min_uses: Words and n-grams that the training texts use less often count as unknown.
        steps: Training steps.
        batch: The toxic texts in a step, and as many others.
        rate: Adam's initial step size for the network.
        embedding_rate: The step size of plain gradient descent for the embeddings, under which
            rare words hardly move and so are not memorized.
        word_dropout: The share of words that a step sees by their characters alone, as it will
            later see unknown words.
        seed: Chooses initial weights and batches.
    """

    window: int = 32
    stride: int = 28
    embedding: int = 8
    hidden: int = 8
    min_uses: int = 3
    steps: int = 200
    batch: int = 16
    rate: float = 0.005
    embedding_rate: float = 0.2
    word_dropout: float = 0.5
    seed: int = 0


class _EncodedTexts(NamedTuple):
    """Texts as codes of distinct words, those words' feature hashes, and the texts' bounds."""

    codes: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.gram_bounds[codes + 1] - self.gram_bounds[codes]
        return self.grams[concat_ranges(self.gram_bounds[codes], counts)], counts


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model.

    Attributes:
        network: Its sizes.
        features: The hashes of the known words and n-grams.
        embeddings: A row for unknown features, and then one for each of ``features``.
        weights: Those of the network that scores a window.
        text_weights: Those that turn the summary of a text's windows into its logit.
    """

    network: NetworkConfig
    features: np.ndarray
    embeddings: np.ndarray
    weights: Weights
    text_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        toxic_share: float,
        network: NetworkConfig,
    ) -> "ToxicityModel":
        """Train on texts that all have a word, for a corpus of which ``toxic_share`` is toxic.

        Without examples of both kinds, the model gives that share to every text.
        """
        random = np.random.default_rng(network.seed)
        reading = _encode_texts(texts)
        features, log_odds = _select_significant_features(
            reading, is_toxic, network.min_uses
        )
        embeddings = random.normal(0, 0.05, (len(features) + 1, network.embedding))
        embeddings[1:, 0], embeddings[_UNKNOWN] = log_odds / 2, 0
        weights = recurrent.init_weights(
            2 * network.embedding + 1, network.hidden, random
        )
        model = cls(
            network, features, embeddings.astype(np.float32), weights, np.zeros(4)
        )
        if is_toxic.any() and not is_toxic.all():
            reading = model._looked_up(reading)
            model._train(reading, is_toxic, random)
            summaries, _ = model._summarize(reading)
            model.text_weights[:] = _fit_text_weights(summaries, is_toxic, random)
        # Training weighed both kinds equally, so the corpus's own odds are still to be added.
        share = np.clip(toxic_share, 1e-6, 1 - 1e-6)
        model.text_weights[-1] += np.log(share / (1 - share))
        return model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability of being toxic, and the word at which its worst window starts.

        A text without words has probability 0.
        """
        reading = self._looked_up(_encode_texts(texts))
        scores = np.zeros(len(texts))
        worst = np.zeros(len(texts), np.int64)
        has_words = np.diff(reading.bounds) > 0
        summaries, worst[has_words] = self._summarize(reading)
        scores[has_words] = recurrent.sigmoid(
            _text_features(summaries) @ self.text_weights
        )
        return scores, worst

    def _summarize(self, reading: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows of the texts that have words.

        Returns:
            Each text's highest logit, expected number of toxic windows and number of windows; and
            the word at which its worst window starts.
        """
        starts, ends, bounds = self._windows(reading.bounds)
        inputs = self._inputs(reading, np.arange(len(reading.words)))
        logits = self._logits(inputs, reading.codes, starts, ends)
        bounds = np.unique(bounds)
        top = _segment_argmax(logits, bounds)
        toxic = recurrent.sigmoid(logits)
        summaries = logits[top], reduce_segments(np.add, toxic, bounds), np.diff(bounds)
        return np.column_stack(summaries), starts[top] - starts[bounds[:-1]]

    def _looked_up(self, reading: _EncodedTexts) -> _EncodedTexts:
        """Replace feature hashes with their rows of ``embeddings``."""
        hashes = pa.chunked_array([reading.words, reading.grams])
        rows = pc.index_in(hashes, pa.array(self.features)).fill_null(-1).to_numpy() + 1
        return reading._replace(
            words=rows[: len(reading.words)], grams=rows[len(reading.words) :]
        )

    def _windows(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start of each window, the end of its text, and the bounds of each text's windows."""
        lengths = np.diff(bounds)
        stride = self.network.stride
        counts = np.maximum(-(-(lengths - self.network.window) // stride) + 1, 1) * (
            lengths > 0
        )
        starts = np.repeat(bounds[:-1], counts) + concat_ranges(0, counts) * stride
        return starts, np.repeat(bounds[1:], counts), sizes_to_offsets(counts)

    def _inputs(self, reading: _EncodedTexts, codes: np.ndarray) -> np.ndarray:
        """The network's input for each of these words, and a last row of zeros for padding."""
        inputs = np.zeros((len(codes) + 1, 2 * self.network.embedding + 1), np.float32)
        for first in range(0, len(codes), _WORDS_PER_BATCH):
            some = codes[first : first + _WORDS_PER_BATCH]
            grams, counts = reading.grams_of(some)
            spelling = reduce_segments(
                np.maximum, self.embeddings.take(grams, 0), sizes_to_offsets(counts)
            )
            parts = (
                self.embeddings[reading.words[some]],
                spelling,
                np.ones((len(some), 1)),
            )
            inputs[first : first + len(some)] = np.hstack(parts)
        return inputs

    def _gather(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """The codes in windows, shaped (step, window), with -1 for padding."""
        places = starts + np.arange(self.network.window)[:, None]
        return np.where(places < ends, codes.take(places, mode="clip"), -1)

    def _logits(
        self,
        inputs: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        logits = np.empty(len(starts), np.float32)
        for first in range(0, len(starts), _WINDOWS_PER_BATCH):
            some = slice(first, first + _WINDOWS_PER_BATCH)
            inside = self._gather(codes, starts[some], ends[some])
            logits[some] = recurrent.forward(
                self.weights, inputs.take(inside, 0), inside >= 0
            )[0]
        return logits

    def _train(
        self, reading: _EncodedTexts, is_toxic: np.ndarray, random: np.random.Generator
    ) -> None:
        network = self.network
        optimizer = Adam(self.weights)
        kinds = np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)
        for step in range(network.steps):
            texts = np.concatenate(
                [random.choice(kind, network.batch) for kind in kinds]
            )
            lengths = np.diff(reading.bounds)[texts]
            all_codes = reading.codes[concat_ranges(reading.bounds[texts], lengths)]
            words, codes = np.unique(all_codes, return_inverse=True)
            inputs = self._inputs(reading, words)
            starts, ends, bounds = self._windows(sizes_to_offsets(lengths))

            if step < network.steps // 2:
                log_odds = inputs[:, 0] + inputs[:, network.embedding]
                suspicion = log_odds[self._gather(codes, starts, ends)].max(axis=0)
            else:
                suspicion = self._logits(inputs, codes, starts, ends)
            top = _segment_argmax(suspicion, bounds)
            inside = self._gather(codes, starts[top], ends[top])
            is_real = inside >= 0

            is_seen = np.ones(inputs.shape, bool)
            is_seen[
                random.random(len(inputs)) < network.word_dropout, : network.embedding
            ] = False
            run = recurrent.forward(self.weights, (inputs * is_seen)[inside], is_real)
            d_logits = (recurrent.sigmoid(run.logits) - is_toxic[texts]) / len(texts)
            gradients, d_windows = recurrent.backward(self.weights, run, d_logits)
            optimizer.step(gradients, network.rate * (1 - step / network.steps))
            d_inputs = (d_windows * is_seen[inside])[is_real]
            self._update_embeddings(reading, words[inside[is_real]], d_inputs)

    def _update_embeddings(
        self, reading: _EncodedTexts, codes: np.ndarray, d_inputs: np.ndarray
    ) -> None:
        d_words, d_spelling = np.split(
            d_inputs[:, :-1] * self.network.embedding_rate, 2, axis=1
        )
        grams, counts = reading.grams_of(codes)
        vectors = self.embeddings[grams]
        peaks = reduce_segments(np.maximum, vectors, sizes_to_offsets(counts))
        at, dimension = np.nonzero(vectors == np.repeat(peaks, counts, axis=0))
        word = np.repeat(np.arange(len(codes)), counts)[at]
        np.subtract.at(
            self.embeddings, (grams[at], dimension), d_spelling[word, dimension]
        )
        np.subtract.at(self.embeddings, reading.words[codes], d_words)


def _encode_texts(texts: pa.Array) -> _EncodedTexts:
    words = split_words(texts)
    plain = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), OUTER_PUNCTUATION
    ).dictionary_encode()
    codes = plain.indices.to_numpy()[words.codes]
    grams = hash_char_ngrams(plain.dictionary, GRAM_ORDERS, PREFIX_ORDERS)
    return _EncodedTexts(codes, words.bounds, hash_strings(plain.dictionary), *grams)


def _segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The place of the first greatest value in each run; none may be empty."""
    counts = np.diff(bounds)
    tops = np.flatnonzero(
        values == np.repeat(reduce_segments(np.maximum, values, bounds), counts)
    )
    return tops[np.searchsorted(tops, bounds[:-1])]


def _text_features(summaries: np.ndarray) -> np.ndarray:
    worst, toxic_windows, windows = summaries.T
    return np.column_stack(
        [worst, np.log1p(toxic_windows), np.log(windows), np.ones_like(worst)]
    )


def _fit_text_weights(
    summaries: np.ndarray, is_toxic: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Logistic regression by Newton's method, with both kinds of text weighing the same."""
    toxic = summaries[is_toxic]
    clean = summaries[~is_toxic]
    hosts = random.choice(clean, len(toxic), p=clean[:, -1] / clean[:, -1].sum())
    diluted = np.column_stack([np.maximum(toxic, hosts)[:, 0], (toxic + hosts)[:, 1:]])
    features = _text_features(np.concatenate([toxic, diluted, clean]))
    sizes = len(toxic), len(toxic), len(clean)
    labels = np.repeat([1, 1, 0], sizes)
    importance = np.repeat(
        np.divide([1 - DILUTED_WEIGHT, DILUTED_WEIGHT, 1], sizes), sizes
    )

    weights = np.zeros(features.shape[1])
    penalty = 1 / len(summaries)
    for _ in range(_NEWTON_STEPS):
        predicted = recurrent.sigmoid(features @ weights)
        slope = features.T @ (importance * (predicted - labels)) + penalty * weights
        curvature = (features.T * importance * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(curvature + penalty * np.eye(len(weights)), slope)
    return weights


def _select_significant_features(
    reading: _EncodedTexts, is_toxic: np.ndarray, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """The known features, and how much likelier each is in toxic texts, if a G-test confirms it.

    A use is a distinct word of a text that has the feature.
    """
    of_words = np.zeros((2, len(reading.words)), np.int32)
    for toxic, start, end in zip(is_toxic, reading.bounds, reading.bounds[1:]):
        of_words[0 if toxic else 1, np.unique(reading.codes[start:end])] += 1
    hashes = np.concatenate([reading.words, reading.grams])
    order = np.argsort(hashes).astype(np.int32)
    hashes.sort()
    bounds = find_run_offsets(hashes)

    def per_feature(own: np.ndarray) -> np.ndarray:
        each = np.concatenate([own, np.repeat(own, np.diff(reading.gram_bounds))])
        return reduce_segments(np.add, each[order], bounds)

    uses = np.array(list(map(per_feature, of_words)))
    shares = (uses.sum(axis=1, keepdims=True) + 1) / (uses.sum() + 2)
    is_known = uses.sum(axis=0) >= min_uses
    uses = uses[:, is_known] + shares
    log_rates = np.log(uses / (uses.sum(axis=0) * shares))
    z_scores = np.sqrt(np.abs(2 * (uses * log_rates).sum(axis=0)))
    log_odds = np.maximum(log_rates[0] - log_rates[1] - LOG_ODDS_FLOOR, 0)
    confidence = np.interp(z_scores, SIGNIFICANT_Z, (0, 1))
    return hashes[bounds[:-1][is_known]], log_odds * confidence
