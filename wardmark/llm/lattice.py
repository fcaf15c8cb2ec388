"""Byte-level (UTF-8) lattice of all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmark.llm.batches import get_bytes_and_offsets

WORD_START = "▁"


class Vocabulary(NamedTuple):
    """A trie of vocabulary pieces with their natural log probabilities.

    ``steps`` holds the sorted transitions, encoded as 256 * node + byte; the transition at index i leads to node
    i + 1. The root, node 0, is the empty prefix and represents end of text. Nodes that are not pieces score -inf.
    """

    steps: np.ndarray
    scores: np.ndarray

    @staticmethod
    def from_scores(
        scores: Mapping[str, float], end_probability: float = 1e-3
    ) -> Vocabulary:
        """Build a vocabulary by normalising the log scores of pieces, where ``WORD_START`` marks the start of a word.

        Every single byte is added as a fallback with the minimum score, so that any word can be segmented.
        """
        pieces = {bytes([byte]): min(scores.values()) for byte in range(256)}
        pieces |= {
            piece.replace(WORD_START, " ").encode(): score
            for piece, score in scores.items()
            if piece
        }
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        log_probs = np.array([pieces.get(prefix, -np.inf) for prefix in nodes])
        log_probs += np.log1p(-end_probability) - np.logaddexp.reduce(log_probs)
        log_probs[0] = np.log(end_probability)
        return Vocabulary(
            np.array(
                [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
            ),
            log_probs,
        )

    @staticmethod
    def from_sentencepiece(path: str) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are integer merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return Vocabulary.from_scores(
            dict(zip(map(model.id_to_piece, piece_ids), scores))
        )


class Lattice:
    """Segmentation lattice for a batch of words, with one edge per piece match. An n-byte word has n + 1 states."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = get_bytes_and_offsets(pc.binary_replace_slice(words, 0, 0, " "))
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts = ends = np.arange(len(data))
        nodes, edges = np.zeros(len(data), np.int64), []
        while len(starts):
            transitions = 256 * nodes + data[ends]
            indices = np.searchsorted(vocabulary.steps, transitions).clip(
                max=len(vocabulary.steps) - 1
            )
            active = vocabulary.steps[indices] == transitions
            starts = starts[active]
            ends = ends[active] + 1
            nodes = indices[active] + 1
            edges.append(
                np.stack([starts, ends, nodes])[
                    :, np.isfinite(vocabulary.scores[nodes])
                ]
            )
            active = ends < offsets[byte_to_word[starts] + 1]
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]

        starts, ends, self._pieces = np.concatenate(edges, axis=1)
        self._words = byte_to_word[starts]
        self._vocabulary = vocabulary
        self._sources, self._targets = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each word, marginalized over all its segmentations."""
        return self._sweep(self._first, self._sources, self._targets)[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute the expected count of each piece from ``word_counts`` with the forward-backward algorithm."""
        forward = self._sweep(self._first, self._sources, self._targets)
        backward = self._sweep(self._last, self._targets, self._sources)
        edge_log_probs = (
            forward[self._sources]
            + self._vocabulary.scores[self._pieces]
            + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._words],
            len(self._vocabulary.scores),
        )

    def _sweep(
        self, start_states: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Run the forward algorithm in log space, one byte position at a time, vectorized across words."""
        depths = np.abs(targets - start_states[self._words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        scores = self._vocabulary.scores[self._pieces[order]]
        log_probs = np.full(self._last[-1] + 1, -np.inf)
        log_probs[start_states] = 0.0
        for start, end in pairwise(np.cumsum(np.bincount(depths))):
            np.logaddexp.at(
                log_probs,
                targets[start:end],
                log_probs[sources[start:end]] + scores[start:end],
            )
        return log_probs
