"""A skip-chain conditional random field (CRF) for word tagging (Sutton and McCallum, 2004).

In addition to the linear chain, skip edges link all mentions of a capitalised word or number in a
document into one entity, regardless of count or distance. Mentions are compared ignoring case,
punctuation and possessive suffixes. An entity propagates the belief of its most confident mention
rather than the product over all mentions, so repeating a name without context does not count as
evidence against it. Skip edges introduce cycles, so marginals are computed with loopy belief
propagation, vectorised over all words in a batch and run until the messages converge.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugehouse.llm.words import Words

PUNCTUATION = "!\"#$%&'()*,.:;<>?[]{}|«»‘’“”"
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
# A message has converged once an update changes none of its log values by more than this.
TOLERANCE = 1e-4
_UNDAMPED_UPDATES = 32
# A word receives messages from the previous word, the next word and its entity.
_BEFORE, _AFTER, _ENTITY = range(3)
# For each direction, the incoming messages the sender combines: all but the receiver's side.
_MESSAGE_SOURCES = ((_BEFORE, _ENTITY), (_AFTER, _ENTITY), (_BEFORE, _AFTER))
_MAX_SHAPE_LENGTH = 24
# Prior log odds of the "none" label against each other label.
_NONE_LABEL_PRIOR = 4.0

Span = tuple[str, int, int]
# (incoming message direction, potential, senders, receivers)
_Edges = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _word_shape(core: str) -> str:
    """Return the word shape with letter runs collapsed, e.g. ``999-99-9999`` or ``A'Aa``."""
    char_classes = (
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in core
    )
    return re.sub(r"([Aa])\1+", r"\1", "".join(char_classes))[:_MAX_SHAPE_LENGTH]


def _extract_word_features(vocab: pa.Array) -> tuple[list[pa.Array], pa.Array]:
    """Return each vocabulary entry's features (word, shape, ending) and nullable entity key."""
    vocab = vocab.cast(pa.string())
    core = pc.utf8_trim(pc.replace_substring(vocab, "'s", ""), PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(core)
    is_lower = pc.utf8_is_lower(core)
    is_upper = pc.utf8_is_upper(core)
    word = pc.utf8_lower(core)
    non_alpha = pc.invert(is_alpha)
    mixed_words = core.filter(non_alpha).to_pylist()
    shape = pc.if_else(is_lower, "a", pc.if_else(is_upper, "A", "Aa"))
    shape = pc.replace_with_mask(
        shape, non_alpha, pa.array(map(_word_shape, mixed_words), pa.string())
    )
    last_char = pc.utf8_slice_codeunits(vocab, -1)
    ending = pc.if_else(pc.utf8_is_alnum(last_char), "", last_char)
    stripped = pa.array(
        [re.sub(r"\W", "", text).lower() for text in mixed_words], pa.string()
    )
    entity_key = pc.replace_with_mask(word, non_alpha, stripped)
    is_mention = pc.and_not(
        pc.greater(pc.utf8_length(entity_key), 2), pc.and_(is_alpha, is_lower)
    )
    return [word, shape, ending], pc.if_else(is_mention, entity_key, None)


class _FactorGraph:
    """Factor graph for a batch of texts: features, chain breaks and mentions by entity."""

    def __init__(self, words: Words, feature_vocabs: Sequence[pa.Array]):
        vocab, token_ids = words.vocabulary
        feature_values, entity_keys = _extract_word_features(vocab)
        self.features = [
            np.r_[
                pc.index_in(values, known).fill_null(len(known)).to_numpy(),
                len(known) + 1,
            ]
            for values, known in zip(feature_values, feature_vocabs, strict=True)
        ]
        pos = np.arange(len(words)) - words.offsets[words.owners]
        length = words.counts[words.owners]
        self.context = [
            np.where(
                (0 <= pos + offset) & (pos + offset < length),
                np.roll(token_ids, -offset),
                -1,
            )
            for offset in CONTEXT_OFFSETS
        ]
        self.breaks = np.flatnonzero(pos[1:] == 0)

        entity_ids = (
            entity_keys.dictionary_encode().indices.fill_null(-1).to_numpy()[token_ids]
        )
        self.mentions = mentions = np.flatnonzero(entity_ids >= 0)
        self.entities = keys = words.owners[mentions] << 32 | entity_ids[mentions]
        order = np.argsort(keys, kind="stable")
        distant = np.diff(mentions[order]) > max(CONTEXT_OFFSETS)
        repeats = np.flatnonzero((np.diff(keys[order]) == 0) & distant)
        self.earlier = mentions[order[repeats]]
        self.later = mentions[order[repeats + 1]]

    def skip_edges(self, none_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return skip-edge senders and receivers, given each mention's probability of no label.

        An entity's most confident mention is its anchor and sends to all other mentions. The anchor
        receives from the most confident mention outside its own context window.
        """
        order = np.lexsort((none_probs, self.entities))
        ranked = self.mentions[order]
        _, starts, entity = np.unique(
            self.entities[order], return_index=True, return_inverse=True
        )
        anchors = ranked[starts][entity]
        others = ranked != anchors
        distant = np.flatnonzero(np.abs(ranked - anchors) > max(CONTEXT_OFFSETS))
        runners_up = distant[np.unique(entity[distant], return_index=True)[1]]
        return (
            np.r_[anchors[others], ranked[runners_up]],
            np.r_[ranked[others], anchors[runners_up]],
        )


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    messages /= messages.sum(axis=0)
    return messages


def _propagate_beliefs(
    evidence: np.ndarray,
    messages: np.ndarray,
    edges: Sequence[_Edges],
    start_nodes: np.ndarray,
) -> None:
    """Update ``messages`` in place until convergence, sending first from ``start_nodes``.

    Only words with pending updates send again, so each text is independent of the rest of its
    batch. Messages that keep changing are increasingly damped to suppress oscillation in cycles.
    """
    update_counts = np.ones((len(messages), evidence.shape[1]), np.float32)
    pending = np.zeros(evidence.shape[1], bool)
    pending[start_nodes] = True
    while pending.any():
        active, pending = pending, np.zeros_like(pending)
        for direction, potential, senders, receivers in edges:
            active_edges = np.flatnonzero(active[senders])
            src = senders[active_edges]
            dst = receivers[active_edges]
            beliefs = evidence.take(src, axis=1)
            for incoming in _MESSAGE_SOURCES[direction]:
                beliefs *= messages[incoming].take(src, axis=1)
            previous = messages[direction].take(dst, axis=1)
            step_size = np.minimum(1, _UNDAMPED_UPDATES / update_counts[direction, dst])
            delta = step_size * np.log(
                _normalize_messages(potential @ beliefs) / previous
            )
            changed = np.abs(delta).max(axis=0) > TOLERANCE
            messages[direction][:, dst[changed]] = (previous * np.exp(delta)).compress(
                changed, axis=1
            )
            update_counts[direction, dst[changed]] += 1
            pending[dst[changed]] = pending[src[changed & (step_size < 1)]] = True


@dataclass
class SkipChainCRF:
    """CRF model: labels (index 0 means none), feature vocabularies and log potentials."""

    labels: Sequence[str]
    known: Sequence[pa.Array]
    emissions: list[np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    def _evidence(self, graph: _FactorGraph) -> np.ndarray:
        scores = np.zeros((len(self.labels), len(graph.context[0])), np.float32)
        scores[0] = _NONE_LABEL_PRIOR
        for i, token_ids in enumerate(graph.context):
            tables = zip(self.emissions, graph.features, strict=True)
            scores += sum(table[i].take(ids, axis=1) for table, ids in tables).take(
                token_ids, axis=1
            )
        return np.exp(np.maximum(scores - scores.max(axis=0), -25))

    def propagate(self, graph: _FactorGraph) -> tuple[np.ndarray, ...]:
        """Run belief propagation on the chain edges to select anchor mentions, then on all edges.

        Return the marginals indexed by label and word, and the beliefs at the left and right end of
        each chain edge with that edge's message excluded.
        """
        evidence = self._evidence(graph)
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        messages = np.full(
            (len(_MESSAGE_SOURCES), *evidence.shape), 1 / len(evidence), np.float32
        )
        nodes = np.arange(evidence.shape[1])
        left = np.delete(nodes[:-1], graph.breaks)
        edges = [(_BEFORE, chain.T, left, left + 1), (_AFTER, chain, left + 1, left)]
        _propagate_beliefs(evidence, messages, edges, nodes)

        chain_beliefs = _normalize_messages(
            (evidence * messages.prod(axis=0)).take(graph.mentions, axis=1)
        )
        senders, receivers = graph.skip_edges(chain_beliefs[0])
        for potential, mask in (
            (skip.T, senders < receivers),
            (skip, senders > receivers),
        ):
            edges.append((_ENTITY, potential, senders[mask], receivers[mask]))
        _propagate_beliefs(evidence, messages, edges, senders)

        beliefs = _normalize_messages(evidence * messages.prod(axis=0))
        return (
            beliefs,
            (beliefs / messages[_AFTER])[:, :-1],
            (beliefs / messages[_BEFORE])[:, 1:],
        )

    def tag(self, words: Words, confidence: float) -> np.ndarray:
        """Return each word's most likely label index, or 0 unless P(any label) > ``confidence``."""
        if not len(words):
            return np.zeros(0, np.intp)
        beliefs = self.propagate(_FactorGraph(words, self.known))[0]
        tags = np.zeros(len(words), np.intp)
        is_confident = beliefs[0] < 1 - confidence
        tags[is_confident] = beliefs[:, is_confident].argmax(axis=0)
        return tags


def _compute_gradients(
    crf: SkipChainCRF, graph: _FactorGraph, targets: np.ndarray
) -> list[np.ndarray]:
    """Return expected minus observed counts for each emission table, then for the transitions."""
    beliefs, left, right = crf.propagate(graph)
    vocab_size = len(graph.features[0])
    vocab_errors = [
        [np.bincount(token_ids, errors, vocab_size) for errors in beliefs - targets]
        for token_ids in np.mod(graph.context, vocab_size)
    ]
    emission_grads = [
        np.array(
            [
                [np.bincount(ids, row, table.shape[2]) for row in rows]
                for rows in vocab_errors
            ]
        )
        for table, ids in zip(crf.emissions, graph.features, strict=True)
    ]
    chain = np.exp(crf.chain)
    edge_mask = np.ones(left.shape[1], np.float32)
    edge_mask[graph.breaks] = 0
    expected = chain * (
        (left * edge_mask / (left * (chain @ right)).sum(axis=0)) @ right.T
    )
    return [
        *emission_grads,
        expected - (targets[:, :-1] * edge_mask) @ targets[:, 1:].T,
    ]


def _estimate_skip_potential(graph: _FactorGraph, targets: np.ndarray) -> np.ndarray:
    """Estimate the log lift of a mention's label given the label of the previous mention."""
    pair_counts = (
        targets[:, graph.earlier] @ targets[:, graph.later].T
        + np.eye(len(targets))
        + 0.1
    )
    priors = _normalize_messages(targets[:, graph.mentions].sum(axis=1) + 1)
    lift = np.log(_normalize_messages(pair_counts + pair_counts.T) / priors[:, None])
    return np.minimum(lift, lift.T).astype(np.float32)


def fit_crf(
    examples: Sequence[tuple[str, Sequence[Span]]],
    steps: int = 60,
    learning_rate: float = 0.6,
    l2_penalty: float = 0.005,
    min_doc_freq: int = 4,
) -> SkipChainCRF:
    """Train a CRF piecewise on texts and their (kind, start, end) spans.

    The linear chain is trained with Adam, using an ``l2_penalty`` that grows with a feature's
    distance from its word; the skip potential is estimated from counts. Feature values in fewer
    than ``min_doc_freq`` texts are treated as unknown, so the model learns to handle
    out-of-vocabulary words.
    """
    labels = ["", *sorted({kind for _, spans in examples for kind, _, _ in spans})]
    tags = [
        next(
            (
                labels.index(k)
                for k, start, end in spans
                if start < w.end() and w.start() < end
            ),
            0,
        )
        for text, spans in examples
        for w in re.finditer(r"\S+", text, re.ASCII)
    ]
    if not tags:
        raise ValueError("There are no words to learn from")
    words = Words.of(pa.array([text for text, _ in examples]))
    vocab, token_ids = words.vocabulary
    feature_vocabs = []
    for values in _extract_word_features(vocab)[0]:
        doc_values = set(
            zip(words.owners.tolist(), values.take(token_ids).to_pylist(), strict=True)
        )
        doc_freq = Counter(value for _, value in doc_values)
        feature_vocabs.append(
            pa.array(
                sorted(v for v in doc_freq if doc_freq[v] >= min_doc_freq), pa.string()
            )
        )

    pair_shape = (len(labels), len(labels))
    shapes = [
        *(
            (len(CONTEXT_OFFSETS), len(labels), len(known) + 2)
            for known in feature_vocabs
        ),
        pair_shape,
    ]
    params = [np.zeros(shape, np.float32) for shape in shapes]
    crf = SkipChainCRF(
        labels,
        feature_vocabs,
        params[:-1],
        params[-1],
        np.zeros(pair_shape, np.float32),
    )
    graph = _FactorGraph(words, feature_vocabs)
    targets = np.eye(len(labels), dtype=np.float32)[:, tags].copy()
    distance_penalty = l2_penalty * 10.0 ** np.abs(CONTEXT_OFFSETS)[:, None, None]
    penalties = [
        distance_penalty,
        10 * distance_penalty,
        100 * distance_penalty,
        100 * l2_penalty,
    ]
    moments = [np.zeros((2, *shape)) for shape in shapes]
    for step in range(1, steps + 1):
        grads = _compute_gradients(crf, graph, targets)
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.9**step)
            / (1 - 0.8**step)
        )
        for param, penalty, (mean, mean_sq), grad in zip(
            params, penalties, moments, grads
        ):
            grad += penalty * param
            mean += 0.2 * (grad - mean)
            mean_sq += 0.1 * (grad**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 0.1)
    crf.skip = _estimate_skip_potential(graph, targets)
    return crf
