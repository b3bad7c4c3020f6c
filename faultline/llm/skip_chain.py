"""A skip-chain conditional random field (Sutton and McCallum, 2004) for entities that pattern matching cannot detect.

In addition to the edges between adjacent tokens, skip edges connect similar tokens anywhere in a document, so the
cue in "Dr. Okafor" also labels a bare "Okafor" three pages later. Skip edges introduce cycles, so labels are inferred
with loopy belief propagation, vectorized over a batch of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np

from faultline.llm.entity_words import (
    CONNECTOR_KINDS,
    KINDS,
    OPEN_KINDS,
    TOKEN_PATTERN,
    classify_token,
    likeness_key,
)
from faultline.llm.learning import minimize
from faultline.llm.tasks import BoundedCache

LABELS = ("outside", "name", "address", "secret", "account")

# Feature templates, which combine the kinds of a token, its neighbours and the two preceding words.
_TEMPLATES = (
    ("own",),
    ("cue",),
    ("next",),
    ("own", "previous"),
    ("own", "next"),
    ("own", "cue"),
    ("cue", "previous"),
    ("own", "cue", "previous"),
    ("own", "cue", "earlier_cue"),
    ("own", "next", "after_next"),
)
_TEMPLATE_SIZE = len(KINDS) ** 3
_INTRODUCING_KINDS = (
    "title",
    "greeting",
    "naming",
    "given",
    "secret_word",
    "account_word",
)

_N_EDGE_TYPES = 3
_N_MESSAGE_PASSES = 8
_WEIGHT_PENALTY = 0.2


class Span(NamedTuple):
    """A PII span of type ``kind``, from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


class TokenGraph:
    """Graph of the candidate entity tokens in a batch of texts, with their features and edges.

    Other tokens, such as punctuation and lowercase words without a cue, are always labelled ``outside`` and only
    contribute context features. ``edges`` holds three pairs of node arrays, which link adjacent tokens, consecutive
    mentions of similar tokens, and each mention to the one introduced by a cue. The number of edges is therefore
    linear in the number of mentions.
    """

    def __init__(self, texts: Sequence[str], kind_cache: BoundedCache | None = None):
        # Empty padding tokens mark document boundaries.
        tokens_by_text = [[*TOKEN_PATTERN.findall(text), "", ""] for text in texts]
        tokens = ["", "", *chain.from_iterable(tokens_by_text)]
        text_offsets = np.cumsum([2, *map(len, tokens_by_text)])
        kind_cache = create_kind_cache() if kind_cache is None else kind_cache
        kinds = np.frombuffer(bytes(map(kind_cache.__getitem__, tokens)), np.uint8)
        last_word_indices = np.maximum.accumulate(
            np.where(_is_kind_in(kinds, CONNECTOR_KINDS), 0, np.arange(len(kinds)))
        )
        cue_indices = np.concatenate([[0], last_word_indices[:-1]])
        follows_secret_word = _is_kind_in(kinds, ["lower"]) & _is_kind_in(
            kinds[cue_indices], ["secret_word"]
        )

        candidate_indices = np.flatnonzero(
            _is_kind_in(kinds, OPEN_KINDS) | follows_secret_word
        )
        self.texts = np.searchsorted(text_offsets, candidate_indices, side="right") - 1
        self.positions = candidate_indices - text_offsets[self.texts]
        context = {
            "own": kinds[candidate_indices],
            "previous": kinds[candidate_indices - 1],
            "next": kinds[candidate_indices + 1],
            "after_next": kinds[candidate_indices + 2],
            "cue": kinds[cue_indices[candidate_indices]],
            "earlier_cue": kinds[cue_indices[cue_indices[candidate_indices]]],
        }
        self.features = np.stack(
            [_feature_ids(template, context) for template in _TEMPLATES]
        )

        left_neighbours = np.flatnonzero(np.diff(candidate_indices) == 1)
        similarity_keys = map(
            likeness_key, map(tokens.__getitem__, candidate_indices.tolist())
        )
        group_ids = (
            np.fromiter(map({}.setdefault, similarity_keys, count()), np.int64)
            * len(texts)
            + self.texts
        )
        self.edges = [
            (left_neighbours, left_neighbours + 1),
            *_skip_edges(group_ids, _follows_cue(context)),
        ]


@dataclass(frozen=True)
class SkipChainCrf:
    """A trained skip-chain CRF.

    ``weights`` has one row per label and one column per entry of ``features``. ``pairs`` holds one matrix of pairwise
    label weights per edge type.
    """

    features: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> SkipChainCrf:
        """Fit the labelled spans by maximum likelihood, using the Bethe approximation of the partition function."""
        graph = TokenGraph([example.text for example in examples])
        one_hot_labels = np.eye(len(LABELS))[:, _true_labels(graph, examples)]
        features, columns = np.unique(graph.features, return_inverse=True)
        columns = columns.reshape(graph.features.shape)

        def count_features(
            marginals: np.ndarray, pair_counts: Sequence[np.ndarray]
        ) -> np.ndarray:
            by_label = [
                np.bincount(columns.ravel(), np.tile(row, len(columns)), len(features))
                for row in marginals
            ]
            return np.concatenate([*by_label, np.ravel(pair_counts)])

        def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights, pair_weights = np.split(parameters, [len(LABELS) * len(features)])
            return weights.reshape(len(LABELS), len(features)), pair_weights.reshape(
                _N_EDGE_TYPES, len(LABELS), len(LABELS)
            )

        observed = count_features(
            one_hot_labels,
            [
                one_hot_labels[:, left] @ one_hot_labels[:, right].T
                for left, right in graph.edges
            ],
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, pair_weights = unpack_parameters(parameters)
            beliefs = BeliefPropagation(
                weights[:, columns].sum(axis=1), graph.edges, pair_weights
            )
            log_partition, pair_counts = beliefs.bethe_estimates()
            loss = log_partition + np.sum(
                parameters * (_WEIGHT_PENALTY / 2 * parameters - observed)
            )
            return (
                loss,
                count_features(beliefs.marginals(), pair_counts)
                - observed
                + _WEIGHT_PENALTY * parameters,
            )

        return cls(
            features,
            *unpack_parameters(minimize(loss_and_gradient, np.zeros(len(observed)))),
        )

    def find_spans(
        self, texts: Sequence[str], kind_cache: BoundedCache | None = None
    ) -> list[list[Span]]:
        """Return the entity spans in each text, merging adjacent tokens that have the same label."""
        graph = TokenGraph(texts, kind_cache)
        columns = np.full(len(_TEMPLATES) * _TEMPLATE_SIZE, len(self.features))
        columns[self.features] = np.arange(len(self.features))
        weights = np.pad(self.weights, [(0, 0), (0, 1)])
        scores = sum(weights[:, columns[features]] for features in graph.features)
        labels = (
            BeliefPropagation(scores, graph.edges, self.pairs)
            .marginals()
            .argmax(axis=0)
        )

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        token_offsets, previous = {}, None
        for node in np.flatnonzero(labels):
            text_index, position, kind = (
                graph.texts[node],
                graph.positions[node],
                LABELS[labels[node]],
            )
            if text_index not in token_offsets:
                token_offsets = {
                    text_index: [
                        token.span()
                        for token in TOKEN_PATTERN.finditer(texts[text_index])
                    ]
                }
            start, end = token_offsets[text_index][position]
            if previous == (text_index, position - 1, kind):
                start = spans_by_text[text_index].pop().start
            spans_by_text[text_index].append(Span(kind, start, end))
            previous = text_index, position, kind
        return spans_by_text


class BeliefPropagation:
    """Sum-product message passing. Arrays have one row per label and, except for the potentials, are in log space.

    The number of iterations is fixed so that a document's labels do not depend on the other documents in its batch.
    """

    def __init__(
        self,
        scores: np.ndarray,
        edges: Sequence[tuple[np.ndarray, np.ndarray]],
        pair_weights: np.ndarray,
    ):
        self._edges = edges
        self._potentials = np.exp(pair_weights)
        self._messages = [np.zeros((2, len(scores), len(left))) for left, _ in edges]
        self._totals = scores
        receivers = np.concatenate(
            [nodes for endpoints in edges for nodes in endpoints]
        )
        for _ in range(_N_MESSAGE_PASSES):
            for edge_type, potential in enumerate(self._potentials):
                left, right = map(_softmax, self._cavities(edge_type))
                self._messages[edge_type] = np.log(
                    [potential @ right, potential.T @ left]
                )
            incoming = np.concatenate(
                [
                    message
                    for message_pair in self._messages
                    for message in message_pair
                ],
                axis=1,
            )
            self._totals = scores + [
                np.bincount(receivers, row, scores.shape[1]) for row in incoming
            ]

    def marginals(self) -> np.ndarray:
        return _softmax(self._totals)

    def bethe_estimates(self) -> tuple[float, list[np.ndarray]]:
        """Estimate the log partition function and the expected label-pair counts for each edge type."""
        node_terms = np.logaddexp.reduce(self._totals)
        log_partition, pair_counts = node_terms.sum(), []
        for edge_type, (endpoints, potential) in enumerate(
            zip(self._edges, self._potentials)
        ):
            cavities = self._cavities(edge_type)
            left, right = map(_softmax, cavities)
            edge_normalizers = np.sum(left * (potential @ right), axis=0)
            pair_counts.append(potential * ((left / edge_normalizers) @ right.T))
            log_partition += np.log(edge_normalizers).sum()
            for cavity, nodes in zip(cavities, endpoints):
                log_partition += np.sum(np.logaddexp.reduce(cavity) - node_terms[nodes])
        return log_partition, pair_counts

    def _cavities(self, edge_type: int) -> list[np.ndarray]:
        """Return the log beliefs at both endpoints of each edge, excluding the message received along that edge."""
        return [
            self._totals[:, nodes] - message
            for nodes, message in zip(self._edges[edge_type], self._messages[edge_type])
        ]


def create_kind_cache() -> BoundedCache:
    """Create a cache that maps each token to the index of its kind in ``KINDS``."""
    kind_indices = {kind: index for index, kind in enumerate(KINDS)}
    return BoundedCache(
        lambda token: kind_indices[classify_token(token) if token else "edge"]
    )


def _feature_ids(
    template: tuple[str, ...], context: dict[str, np.ndarray]
) -> np.ndarray:
    flat_indices = np.ravel_multi_index(
        [context[name] for name in template], [len(KINDS)] * len(template)
    )
    return _TEMPLATES.index(template) * _TEMPLATE_SIZE + flat_indices


def _is_kind_in(kinds: np.ndarray, names: Sequence[str]) -> np.ndarray:
    return np.isin(KINDS, names)[kinds]


def _follows_cue(context: dict[str, np.ndarray]) -> np.ndarray:
    """Return whether each token is the first or second word after a cue in the same sentence."""
    starts_sentence = _is_kind_in(
        context["previous"], ["stop", "line_end"]
    ) & ~_is_kind_in(context["cue"], ["title", "initial"])
    is_second_word = _is_kind_in(
        context["cue"], ["capitalised", "initial"]
    ) & _is_kind_in(context["earlier_cue"], _INTRODUCING_KINDS)
    return (
        _is_kind_in(context["cue"], _INTRODUCING_KINDS) | is_second_word
    ) & ~starts_sentence


def _skip_edges(
    group_ids: np.ndarray, follows_cue: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    order = np.lexsort((~follows_cue, group_ids))
    starts_group = np.diff(group_ids[order], prepend=-1) != 0
    heads = order[np.flatnonzero(starts_group)[np.cumsum(starts_group) - 1]]
    links_to_head = follows_cue[heads] & ~starts_group
    successors = np.flatnonzero(
        ~starts_group & ~(links_to_head & np.roll(starts_group, 1))
    )
    return [
        (order[successors - 1], order[successors]),
        (heads[links_to_head], order[links_to_head]),
    ]


def _true_labels(graph: TokenGraph, examples: Sequence[Example]) -> np.ndarray:
    labels = np.zeros(len(graph.texts), np.intp)
    bounds = np.searchsorted(graph.texts, np.arange(len(examples) + 1))
    for (text, spans), start, end in zip(examples, bounds, bounds[1:]):
        token_starts = np.array(
            [token.start() for token in TOKEN_PATTERN.finditer(text)]
        )[graph.positions[start:end]]
        for span in spans:
            labels[start:end][
                (token_starts >= span.start) & (token_starts < span.end)
            ] = LABELS.index(span.kind)
    return labels


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
