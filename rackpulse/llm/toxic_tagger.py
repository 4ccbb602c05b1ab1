"""A toxic span tagger trained from document-level labels.

Tokens are lower-cased words, with the word itself and its prefixes as features. A cue is a feature
that is far more frequent in toxic documents than in clean ones. Tokens with a cue in toxic
documents are labelled toxic and all others clean, and a conditional random field (CRF) is fitted to
those labels. The sum of a text's marginals is its expected number of toxic tokens, from which a
logistic model computes the document score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rackpulse.llm.arrays import (
    HashIndex,
    mix64,
    find_segment_ids,
    chunk_by_size,
    find_true_runs,
    window_hashes,
)
from rackpulse.llm.crf import TokenSequences, CrfWeights, fit_crf, compute_marginals
from rackpulse.llm.words import (
    PREFIX_BYTE_MASKS,
    WordSpans,
    split_normalized_words,
    sliding_uint64_view,
)

_PREFIX_BYTES = range(4, 9)

# Cue thresholds: the toxic-to-clean frequency ratio to exceed, and the minimum log-likelihood ratio.
_CUE_RATIO = 2.0
_CUE_EVIDENCE = 7.0

# Ignore tiny marginals, which would otherwise add up to make any sufficiently long text toxic.
_MIN_MARGINAL = 0.05

_CHAIN_BYTES = 1 << 17
_NUM_EPOCHS = 3
_MIN_STEPS = 60


class _TokenAttributes(NamedTuple):
    """Inputs to feature extraction: each token's hash, first eight bytes and capped byte length."""

    bounds: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: WordSpans) -> _TokenAttributes:
        sizes = np.minimum(words.ends - words.starts, 255).astype(np.uint8)
        return cls(
            words.bounds,
            words.hashes(),
            sliding_uint64_view(words.data)[words.starts],
            sizes,
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token indices and feature hashes for each feature type."""
        yield np.arange(len(self.hashes)), self.hashes
        for prefix_size in _PREFIX_BYTES:
            token_indices = np.flatnonzero(self.sizes > prefix_size)
            yield token_indices, mix64(
                self.heads[token_indices] & PREFIX_BYTE_MASKS[prefix_size]
            )

    def chain(self, cues: HashIndex) -> TokenSequences:
        """Build the CRF input by mapping each token's features to their indices in ``cues``."""
        matched_tokens, feature_ids = [], []
        for token_indices, hashes in self.features():
            found, cue_indices = cues.find(hashes)
            matched_tokens.append(token_indices[found])
            feature_ids.append(cue_indices)
        return TokenSequences(
            self.bounds, np.concatenate(matched_tokens), np.concatenate(feature_ids)
        )


def _compute_document_features(
    probabilities: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a bias term and log1p of each text's expected toxic tokens, in total and per hundred."""
    token_counts = np.diff(bounds)
    candidates = np.flatnonzero(probabilities >= _MIN_MARGINAL)
    expected_counts = np.bincount(
        find_segment_ids(bounds, candidates),
        probabilities[candidates],
        len(token_counts),
    )
    density = 100 * expected_counts / (token_counts + 100)
    return np.column_stack(
        (np.ones(len(token_counts)), np.log1p(expected_counts), np.log1p(density))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class TaggingResult(NamedTuple):
    """A score per text, plus the text index and code point offsets of each toxic span."""

    scores: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Tagger(NamedTuple):
    """A trained tagger: cue hashes, CRF weights and calibration weights for the document score."""

    cues: HashIndex
    field: CrfWeights
    calibration: np.ndarray

    def tag(self, texts: Sequence[str]) -> TaggingResult:
        """Score texts and find the runs of tokens with a toxic probability of at least 0.5."""
        words = split_normalized_words(texts)
        probabilities = compute_marginals(
            self.field, _TokenAttributes.of(words).chain(self.cues)
        )
        scores = _sigmoid(
            _compute_document_features(probabilities, words.bounds) @ self.calibration
        )
        run_starts, run_ends = find_true_runs(probabilities >= 0.5, words.bounds)
        text_indices = find_segment_ids(words.bounds, run_starts)
        byte_offsets = np.stack((words.starts[run_starts], words.ends[run_ends - 1]))
        # Round off floating-point noise, which depends on the other texts in the batch.
        return TaggingResult(
            scores.round(9),
            text_indices,
            *words.characters_before(byte_offsets, text_indices),
        )


def _select_toxic_features(
    batches: Sequence[_TokenAttributes], toxic_masks: Sequence[np.ndarray]
) -> HashIndex:
    """Select the features that are significantly more frequent in toxic documents.

    Tokens are deduplicated by label and trigram context so that repeated text cannot inflate counts.
    """
    labels = np.concatenate(toxic_masks)
    context_hashes = window_hashes(
        np.pad(np.concatenate([batch.hashes for batch in batches]), 1), 3
    )
    is_first = np.zeros(len(labels), bool)
    is_first[np.unique(context_hashes + labels, return_index=True)[1]] = True
    null_odds = (
        _CUE_RATIO * (np.sum(is_first & labels) + 1) / (np.sum(is_first & ~labels) + 1)
    )
    null_rate = null_odds / (1 + null_odds)

    cues = []
    batch_offsets = np.cumsum([0, *map(len, toxic_masks)])
    for feature_group in zip(*(batch.features() for batch in batches)):
        token_indices = np.concatenate(
            [
                offset + indices
                for offset, (indices, _) in zip(batch_offsets, feature_group)
            ]
        )
        hashes = np.concatenate([hashes for _, hashes in feature_group])
        features, toxic_counts = np.unique(
            hashes[(is_first & labels)[token_indices]], return_counts=True
        )
        clean_hashes = np.sort(hashes[(is_first & ~labels)[token_indices]])
        clean_counts = np.searchsorted(
            clean_hashes, features, "right"
        ) - np.searchsorted(clean_hashes, features)
        toxic_rate = toxic_counts / (toxic_counts + clean_counts)
        log_likelihood_ratio = toxic_counts * np.log(toxic_rate / null_rate)
        log_likelihood_ratio += clean_counts * np.log(
            np.maximum(1 - toxic_rate, 1e-12) / (1 - null_rate)
        )
        cues.append(
            features[(toxic_rate > null_rate) & (log_likelihood_ratio >= _CUE_EVIDENCE)]
        )
    return HashIndex(np.sort(np.concatenate(cues)))


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by damped Newton steps. With no data it predicts clean."""
    prior = np.array([-2.0, 0.0, 0.0])
    weights, l2_penalty = prior.copy(), 0.1
    for _ in range(30):
        predictions = _sigmoid(features @ weights)
        gradient = features.T @ (labels - predictions) - l2_penalty * (weights - prior)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max() / 2)
    return weights


def fit_tagger(texts: Sequence[str], toxic_labels: Sequence[bool]) -> Tagger:
    """Train a tagger from texts and their document-level toxicity labels."""
    order = np.argsort(mix64(np.arange(len(texts), dtype=np.uint64)))
    texts, labels = [texts[index] for index in order], np.array(toxic_labels, bool)[
        order
    ]
    batch_ranges = list(chunk_by_size([len(text) for text in texts], _CHAIN_BYTES)) or [
        (0, 0)
    ]
    batches = [
        _TokenAttributes.of(split_normalized_words(texts[start:end]))
        for start, end in batch_ranges
    ]
    toxic_masks = [
        np.repeat(labels[start:end], np.diff(batch.bounds))
        for batch, (start, end) in zip(batches, batch_ranges)
    ]
    cues = _select_toxic_features(batches, toxic_masks)

    examples = []
    for batch, is_toxic in zip(batches, toxic_masks):
        sequences, tags = batch.chain(cues), np.zeros(len(is_toxic), np.int8)
        tags[sequences.tokens] = is_toxic[sequences.tokens]
        examples.append((sequences, tags))
    crf_weights = fit_crf(
        examples, len(cues.hashes), max(_MIN_STEPS, _NUM_EPOCHS * len(examples))
    )
    doc_features = [
        _compute_document_features(
            compute_marginals(crf_weights, sequences), sequences.bounds
        )
        for sequences, _ in examples
    ]
    return Tagger(cues, crf_weights, _fit_calibration(np.vstack(doc_features), labels))
