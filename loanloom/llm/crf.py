"""A skip-chain conditional random field (Sutton and McCallum, 2004) for document-level token labeling.

Labels follow the BIO scheme for each entity type. Plain lowercase words are always labeled O; every other token gets a
unary potential from its features, and chain edges connect adjacent tokens. Skip edges connect distant mentions: each
repeat of a notable token links to its highest-scoring mention, which links to the highest-scoring token with the same
stem, so edges never outnumber tokens. All edges of a type share one potential. Loopy belief propagation then carries
evidence from one mention, such as "Dr. Okafor", to mentions without such context elsewhere in the document.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np

from loanloom.llm.fitting import minimize_adam, softmax
from loanloom.llm.lexicon import Lexicon
from loanloom.llm.shingles import is_run_start
from loanloom.llm.token_features import (
    SHAPE_FEATURE_INDEX,
    TOKEN_PATTERN,
    CandidateTokens,
    TokenFeaturizer,
)

# Fixed iteration count, so a document's labels do not depend on the other documents in its batch.
NUM_SWEEPS = 6

# Personal data is much rarer in a real corpus than in the training set, so this threshold applies even uncalibrated.
MIN_LOG_ODDS = 2.0

TRAINING_STEPS = 60
L2_PENALTY = 0.7

# Minimum number of training tokens a feature must occur in to get its own weights.
MIN_TOKENS = 5

LOG_ZERO = -1e4

# Label 0 is O (outside), followed by a B (begin) and an I (inside) label for each entity type.
_BEGINS = slice(1, None, 2)
_CONTINUES = slice(2, None, 2)


class Span(NamedTuple):
    """An entity span, with code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Edges:
    """All edges of one type, with the latest log-space messages sent to their first and second endpoints."""

    def __init__(
        self, first: np.ndarray, second: np.ndarray, weight: np.ndarray | float = 1.0
    ):
        self.ends = (first, second)
        self.weight = np.float32(weight)
        self.messages = (0, 0)

    def opinions(self, beliefs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each endpoint's unnormalized cavity distribution: its belief excluding this edge's message."""
        for endpoint, message in zip(self.ends, self.messages):
            log_cavity = beliefs.take(endpoint, axis=1) - message
            log_cavity -= log_cavity.max(0)
            # Clip from below to keep the exponentials out of the slow subnormal range.
            yield np.exp(np.maximum(log_cavity, -50, out=log_cavity), out=log_cavity)

    def send(self, beliefs: np.ndarray, factor: np.ndarray, totals: np.ndarray) -> None:
        """Update the messages in both directions and add them to the per-token `totals` in place."""
        first, second = self.opinions(beliefs)
        self.messages = np.log(factor @ second) * self.weight, np.log(factor.T @ first)
        for endpoint, messages in zip(self.ends, self.messages):
            for total, message in zip(totals, messages):
                np.add.at(total, endpoint, message)


def _build_star_edges(
    positions: np.ndarray, keys: np.ndarray, scores: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Link each key's top-scoring position (its hub) to the rest. Return the edges and hub indices into `positions`."""
    order = np.lexsort((-scores[positions], keys))
    is_hub = is_run_start(keys[order])
    star_ids = (np.cumsum(is_hub) - 1)[~is_hub]
    # Repeats are not independent evidence, so the hub receives the average of their messages.
    weight = 1 / np.bincount(star_ids)[star_ids]
    return (
        Edges(positions[order[is_hub]][star_ids], positions[order[~is_hub]], weight),
        order[is_hub],
    )


def _unary_potentials(
    tokens: CandidateTokens, feature_rows: Sequence[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    unary = np.ascontiguousarray(
        sum(weights.take(rows, axis=0) for rows in feature_rows).T
    )
    unary[_CONTINUES, ~tokens.follows_open] = LOG_ZERO
    return unary


def propagate_beliefs(
    tokens: CandidateTokens, unary: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, list[Edges]]:
    """Run sum-product message passing. Return the tokens' log beliefs (one row per label) and the three edge sets."""
    scores = unary[1:].max(0, initial=LOG_ZERO) - unary[0]
    successors = np.flatnonzero(tokens.follows_open)
    repeat_edges, hubs = _build_star_edges(tokens.notable, tokens.spellings, scores)
    stem_edges, _ = _build_star_edges(tokens.notable[hubs], tokens.stems[hubs], scores)
    beliefs = unary
    graph = [Edges(successors - 1, successors), repeat_edges, stem_edges]
    for _ in range(NUM_SWEEPS):
        totals = unary.copy()
        for edges, factor in zip(graph, np.exp(potentials)):
            edges.send(beliefs, factor, totals)
        beliefs = totals
    return beliefs, graph


@dataclass(frozen=True)
class Tagger:
    """A trained CRF that reports entities whose top-scoring token exceeds the `least_log_odds` threshold for its type.

    `weights` has one row per entry of the sorted `features`, plus a final zero row for unknown features. `potentials`
    holds the pairwise log potentials for chain edges, repeated-token edges and same-stem edges.
    """

    kinds: Sequence[str]
    lexicon: Lexicon
    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray
    least_log_odds: Mapping[str, float]

    def start(self) -> Callable[[Sequence[str]], Iterator[list[Span]]]:
        """Return a function that yields each text's entity spans in order. It caches tokens across calls."""
        featurizer = TokenFeaturizer(self.lexicon)

        def tag(texts: Sequence[str]) -> Iterator[list[Span]]:
            entities_by_document = [[] for _ in texts]
            for document, log_odds, kind, first, last in self.entities(
                featurizer.read(texts)
            ):
                if log_odds > self.least_log_odds[kind]:
                    entities_by_document[document].append((kind, first, last))
            return map(_entities_to_spans, texts, entities_by_document)

        return tag

    def own_potentials(self, tokens: CandidateTokens) -> np.ndarray:
        """Return the tokens' unary log potentials, computed from their features, with one row per label."""
        return _unary_potentials(
            tokens,
            [_lookup_feature_rows(self.features, keys) for keys in tokens.features],
            self.weights,
        )

    def entities(
        self, tokens: CandidateTokens
    ) -> Iterator[tuple[int, float, str, int, int]]:
        """Yield (document, log odds, kind, first token, last token) for each run more likely an entity than not.

        A single missed repeat leaks a redacted entity, so the skip-edge message from a confident mention to its
        repeats is counted a second time, capped at MIN_LOG_ODDS. Texts without a confident mention are unaffected.
        """
        beliefs, (_, repeat_edges, _) = propagate_beliefs(
            tokens, self.own_potentials(tokens), self.potentials
        )
        log_odds = (
            np.vstack(
                [beliefs[:1], np.logaddexp(beliefs[_BEGINS], beliefs[_CONTINUES])]
            )
            - beliefs[0]
        )
        (hubs, repeats), hub_messages = repeat_edges.ends, repeat_edges.messages[1]
        boost = np.minimum(hub_messages.max(0) - hub_messages[0], MIN_LOG_ODDS)
        log_odds[0, repeats] = -boost * (log_odds[:, hubs].max(0) > MIN_LOG_ODDS)
        entity_tokens = np.flatnonzero(log_odds.max(0) > log_odds[0])
        kinds = log_odds[:, entity_tokens].argmax(0)
        is_continuation = (
            beliefs[2 * kinds, entity_tokens] > beliefs[2 * kinds - 1, entity_tokens]
        )
        run_starts = np.flatnonzero(
            ~is_continuation
            | is_run_start(kinds)
            | (np.diff(entity_tokens, prepend=-2) > 1)
        )
        # Threshold on the maximum score per stem, so mentions of a stem are accepted or rejected together.
        mentions, _, notable_indices = np.intersect1d(
            entity_tokens, tokens.notable, True, return_indices=True
        )
        stems = np.unique_inverse(tokens.stems[notable_indices]).inverse_indices
        max_by_stem = np.zeros((len(stems), len(log_odds)), log_odds.dtype)
        np.maximum.at(max_by_stem, stems, log_odds[:, mentions].T)
        # Initials and other very short tokens cannot form an entity on their own.
        log_odds[:] = 0
        log_odds[:, mentions] = max_by_stem[stems].T
        for run, kind in zip(
            np.split(entity_tokens, run_starts[1:]), kinds[run_starts]
        ):
            first, last = tokens.positions[run[[0, -1]]].tolist()
            yield tokens.documents[run[0]], float(
                log_odds[kind, run].max()
            ), self.kinds[kind - 1], first, last


def _lookup_feature_rows(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
    indices = features.searchsorted(keys)
    return np.where(
        np.append(features, np.uint64(0))[indices] == keys, indices, len(features)
    ).astype(np.int32)


def _entities_to_spans(
    text: str, entities: Sequence[tuple[str, int, int]]
) -> list[Span]:
    spans, tokens, consumed = [], TOKEN_PATTERN.finditer(text), 0
    for kind, first, last in entities:
        if words := [
            token
            for token in islice(tokens, first - consumed, last + 1 - consumed)
            if token[0][0].isalnum()
        ]:
            spans.append(Span(kind, words[0].start(), words[-1].end()))
        consumed = last + 1
    return spans


def _labels(text: str, spans: Sequence[Span], kinds: Sequence[str]) -> list[int]:
    label_by_offset = {
        i: 2 * kinds.index(kind) + 1 + (i > start)
        for kind, start, end in spans
        for i in range(start, end)
    }
    return [
        label_by_offset.get(token.start(), 0) for token in TOKEN_PATTERN.finditer(text)
    ]


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], lexicon: Lexicon = Lexicon.of()
) -> Tagger:
    """Train a tagger on annotated texts by maximum likelihood, approximating the true marginals with the beliefs."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    tokens = TokenFeaturizer(lexicon).read([text for text, _ in examples])
    document_labels = [_labels(*example, kinds) for example in examples]
    labels = np.array(
        [
            document_labels[document][i]
            for document, i in zip(tokens.documents, tokens.positions)
        ],
        int,
    )
    # An entity interrupted by a plain word restarts with a B label.
    labels -= (labels > 0) & (labels % 2 == 0) & ~tokens.follows_open
    one_hot = np.eye(2 * len(kinds) + 1, dtype=np.float32).take(labels, axis=1)
    keys, counts = np.unique(tokens.features, return_counts=True)
    features = keys[counts >= MIN_TOKENS]
    rows = _lookup_feature_rows(features, tokens.features).astype(np.intp)
    label_kinds = (np.arange(len(one_hot)) + 1) // 2

    def compute_gradients(
        weights: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        beliefs, graph = propagate_beliefs(
            tokens, _unary_potentials(tokens, rows, weights), potentials
        )
        errors = (softmax(beliefs, axis=0) - one_hot).astype(float)
        weight_grad = np.stack(
            [
                np.bincount(rows.ravel(), np.tile(row, len(rows)), len(weights))
                for row in errors
            ],
            1,
        )
        weight_grad[-1], potential_grads = 0, []
        for edges, factor in zip(graph, np.exp(potentials)):
            first, second = edges.opinions(beliefs)
            expected = factor * (
                (first / (first * (factor @ second)).sum(0)) @ second.T
            )
            potential_grads.append(
                expected - one_hot[:, edges.ends[0]] @ one_hot[:, edges.ends[1]].T
            )
        # Skip edges are symmetric and only penalize mismatched types, so repetition alone never creates an entity.
        potential_grads[1:] = [
            (grad + grad.T) * (label_kinds != label_kinds[:, None])
            for grad in potential_grads[1:]
        ]
        return (
            weight_grad + L2_PENALTY * weights,
            np.array(potential_grads) + L2_PENALTY * potentials,
        )

    params = [
        np.zeros(shape, np.float32)
        for shape in (
            (len(features) + 1, len(one_hot)),
            (3, len(one_hot), len(one_hot)),
        )
    ]
    # Mask out entity types that never occur with a given token shape in the training data.
    is_seen = np.zeros((len(features) + 1, len(kinds) + 1), bool)
    is_seen[rows[SHAPE_FEATURE_INDEX], label_kinds[labels]] = is_seen[:, 0] = is_seen[
        -1
    ] = True
    params[0][rows[SHAPE_FEATURE_INDEX]] = (
        LOG_ZERO * ~is_seen[rows[SHAPE_FEATURE_INDEX]][:, label_kinds]
    )
    thresholds = dict.fromkeys(kinds, MIN_LOG_ODDS)
    return Tagger(
        kinds,
        lexicon,
        features,
        *minimize_adam(compute_gradients, params, TRAINING_STEPS, rate=0.6),
        thresholds,
    )


def calibrate(
    tagger: Tagger, clean_pages: Sequence[str], max_false_positive_rate: float
) -> Tagger:
    """Raise each entity type's threshold to cap its page-level false positive rate on held-out, entity-free pages."""
    page_scores = {
        kind: [threshold] * (len(clean_pages) + 1)
        for kind, threshold in tagger.least_log_odds.items()
    }
    for page, log_odds, kind, *_ in tagger.entities(
        TokenFeaturizer(tagger.lexicon).read(clean_pages)
    ):
        page_scores[kind][page] = max(page_scores[kind][page], log_odds)
    num_allowed = int(max_false_positive_rate * len(clean_pages))
    return replace(
        tagger,
        least_log_odds={
            kind: sorted(scores)[-1 - num_allowed]
            for kind, scores in page_scores.items()
        },
    )
