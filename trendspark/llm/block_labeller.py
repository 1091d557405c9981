"""A bidirectional LSTM sequence labeller that classifies a page's blocks as article content or boilerplate.

Each block is represented by learned embeddings of its hashed tag path and words, plus a few numeric features
(based on Leonhardt et al., 2020). Predictions combine these inputs with the hidden states from both directions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendspark.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from trendspark.llm.block_examples import Example
from trendspark.llm.html_blocks import Block
from trendspark.llm.tag_paths import (
    PathEmbeddings,
    Tree,
    scatter_add_rows,
    find_frequent_features,
)
from trendspark.llm.words import hash_words, split_words
from trendspark.models.kernels import adam

_PATH_EMBEDDING_DIM = 16
_WORD_ROWS, _WORD_WIDTH = 1 << 12, 4
_PHRASE_WORDS = 3
_N_NUMERIC_FEATURES = 5
_DIRECTIONS = ("forward", "backward")
_PAGES_PER_BATCH = 48
_TRAINING_BLOCKS = 80
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.002

Weights = dict[str, np.ndarray]


class Pages(NamedTuple):
    """Encoded block features for a batch of pages. ``words`` holds each block's word embedding indices."""

    tree: Tree
    words: np.ndarray
    n_words: np.ndarray
    measures: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]], path_vocab: np.ndarray) -> "Pages":
        """Encode a batch of pages. The batch must contain at least one block."""
        texts, paths, link_ratios, levels_up = zip(
            *(block for blocks in pages for block in blocks)
        )
        words, word_offsets = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
        n_words = np.diff(word_offsets)
        ends_sentence = [text[-1] in ".!?。" for text in texts]
        features = (
            np.log(n_words.clip(max=100)) / 3,
            n_words < 4,
            ends_sentence,
            link_ratios,
            np.less(levels_up, 2),
        )
        word_ids = hash_words(words).view(np.int64) & (_WORD_ROWS - 1)
        lengths = np.array(list(map(len, pages)))
        return cls(
            Tree.of(paths, path_vocab),
            word_ids,
            n_words,
            np.column_stack(features).astype(np.float32),
            lengths,
        )


def label_blocks(
    weights: Weights, pages: Sequence[Sequence[Block]]
) -> list[np.ndarray]:
    """Return a boolean mask of article blocks for each page. Long pages are not truncated or chunked."""
    labels = (
        _ForwardPass(weights, Pages.of(pages, weights["marks"])).logits > 0
        if any(pages)
        else np.empty(0, bool)
    )
    return np.split(labels, np.cumsum([len(blocks) for blocks in pages]))[:-1]


def init_weights(units: int, vocab_size: int, rng: np.random.Generator) -> Weights:
    """Initialize layers randomly. Embeddings start at zero so that features unseen in training have no effect."""
    input_dim = _PATH_EMBEDDING_DIM + _WORD_WIDTH + _N_NUMERIC_FEATURES + 1
    weights = {
        "paths": np.zeros((vocab_size, 2 * _PATH_EMBEDDING_DIM)),
        "words": np.zeros((_WORD_ROWS, _WORD_WIDTH)),
    }
    weights |= {
        name: rng.normal(0, (input_dim + units) ** -0.5, (input_dim + units, 4 * units))
        for name in _DIRECTIONS
    }
    weights["output"] = rng.normal(0, 0.3, input_dim + 2 * units)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train_labeller(
    examples: Sequence[Example], units: int, epochs: int, seed: int
) -> Weights:
    """Minimize per-block cross-entropy with Adam. Long pages are split into chunks for training."""
    rng = np.random.default_rng(seed)
    chunks = [
        (
            blocks[start : start + _TRAINING_BLOCKS],
            labels[start : start + _TRAINING_BLOCKS],
        )
        for blocks, labels in examples
        for start in range(0, len(blocks), _TRAINING_BLOCKS)
    ]
    # Bucket by length, since the longest sequence determines a batch's run time.
    length_order = np.argsort(
        [len(labels) for _, labels in chunks] + rng.normal(0, 3, len(chunks))
    )
    batches = []
    path_vocab = find_frequent_features(
        [block.path for block in blocks] for blocks, _ in examples
    )
    for batch_indices in np.array_split(
        length_order, -(-len(chunks) // _PAGES_PER_BATCH)
    ):
        pages, labels = zip(*(chunks[index] for index in batch_indices))
        batches.append((Pages.of(pages, path_vocab), np.concatenate(labels)))

    weights = init_weights(units, len(path_vocab), rng)
    moments = {
        name: (np.zeros_like(values), np.zeros_like(values))
        for name, values in weights.items()
    }
    order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    step_sizes = adam.compute_step_sizes(
        np.arange(1, len(order) + 1), _LEARNING_RATE
    ) * np.linspace(1, 0.05, len(order))
    for batch_index, step_size in zip(order, step_sizes.astype(np.float32)):
        for name, gradient in loss_and_gradients(weights, *batches[batch_index])[
            1
        ].items():
            adam.update(weights[name], *moments[name], gradient, step_size)
        weights["paths"][:, :_PATH_EMBEDDING_DIM] *= 1 - _WEIGHT_DECAY
        # Clamp at zero so an element can attenuate its inherited embedding but never amplify it.
        np.maximum(
            weights["paths"][:, _PATH_EMBEDDING_DIM:],
            0,
            out=weights["paths"][:, _PATH_EMBEDDING_DIM:],
        )
    return weights | {"marks": path_vocab}


def loss_and_gradients(
    weights: Weights, pages: Pages, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean per-block cross-entropy and its gradients, using full backpropagation through time."""
    forward = _ForwardPass(weights, pages, for_training=True)
    d_logits = (_sigmoid(forward.logits) - labels) / len(labels)
    gradients = {"output": d_logits @ forward.states}
    input_dim = forward.inputs.shape[1]
    d_inputs, d_hidden = np.hsplit(np.outer(d_logits, weights["output"]), [input_dim])
    for name, d_lstm_outputs in zip(_DIRECTIONS, np.hsplit(d_hidden, 2)):
        gradients[name], d_lstm_inputs = forward.directions[name].backpropagate(
            d_lstm_outputs
        )
        d_inputs += d_lstm_inputs
    d_paths, d_words, _ = np.hsplit(
        d_inputs, [_PATH_EMBEDDING_DIM, _PATH_EMBEDDING_DIM + _WORD_WIDTH]
    )
    gradients |= {
        "paths": forward.paths.backpropagate(d_paths),
        "words": np.zeros_like(weights["words"]),
    }
    d_word_sums = d_words * (1 - forward.wording**2) * forward.word_shares
    scatter_add_rows(
        gradients["words"],
        pages.words,
        d_word_sums[lengths_to_parent_indices(pages.n_words)],
    )
    return (
        float(np.mean(np.logaddexp(0, forward.logits) - forward.logits * labels)),
        gradients,
    )


class _ForwardPass:
    """Activations and logits for a batch of pages."""

    def __init__(self, weights: Weights, pages: Pages, for_training: bool = False):
        self.paths = PathEmbeddings(weights["paths"], pages.tree)
        # Use sum pooling for short phrases and scaled mean pooling for longer texts, whose length is unbounded.
        self.word_shares = np.float32(
            _PHRASE_WORDS / np.maximum(pages.n_words, _PHRASE_WORDS)
        )[:, None]
        word_sums = np.add.reduceat(
            weights["words"].take(pages.words, axis=0),
            lengths_to_offsets(pages.n_words)[:-1],
        )
        # Bound with tanh so that a repeated word cannot outweigh the markup features.
        self.wording = np.tanh(word_sums * self.word_shares)
        embeddings = self.paths.vectors, self.wording
        self.inputs = np.column_stack(
            [*embeddings, pages.measures, np.ones(len(pages.measures), np.float32)]
        )
        self.directions = {
            name: _LstmPass(
                weights[name], self.inputs, pages.lengths, name, for_training
            )
            for name in _DIRECTIONS
        }
        self.states = np.hstack(
            [self.inputs, *(direction.hidden for direction in self.directions.values())]
        )
        self.logits = self.states @ weights["output"]


class _LstmPass:
    """A batched LSTM pass in one direction. Pages are sorted longest first, so the active ones form a prefix."""

    def __init__(
        self,
        layer: np.ndarray,
        inputs: np.ndarray,
        lengths: np.ndarray,
        direction: str,
        for_training: bool,
    ):
        self._inputs, self._kernel, self._recurrent = inputs, *np.vsplit(
            layer, [inputs.shape[1]]
        )
        order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)
        starts, stride = (
            (offsets[order], 1)
            if direction == "forward"
            else (offsets[order + 1] - 1, -1)
        )
        batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        projected = inputs @ self._kernel
        units = len(self._recurrent)
        self.hidden = np.empty((len(inputs), units), projected.dtype)
        self._steps = []
        hidden = cell = np.zeros((len(lengths), units), projected.dtype)
        for timestep, n_active in enumerate(batch_sizes.tolist()):
            rows = starts[:n_active] + stride * timestep
            hidden = hidden[:n_active]
            prev_cell = cell[:n_active]
            preacts = (
                (projected[rows] + hidden @ self._recurrent)
                .reshape(n_active, 4, units)
                .swapaxes(0, 1)
            )
            (input_gate, forget_gate, output_gate), candidate = _sigmoid(
                preacts[:3]
            ), np.tanh(preacts[3])
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            if for_training:
                self._steps.append(
                    (
                        rows,
                        hidden,
                        prev_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        tanh_cell,
                    )
                )
            self.hidden[rows] = hidden = output_gate * tanh_cell

    def backpropagate(self, d_hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the layer weight and input gradients, given the gradient for each block's hidden state."""
        d_preacts = np.empty((len(d_hidden), self._kernel.shape[1]), d_hidden.dtype)
        prev_hidden = np.empty_like(self.hidden)
        d_next_hidden, d_next_cell = np.zeros(
            (2, *self._steps[0][1].shape), d_hidden.dtype
        )
        for (
            rows,
            hidden,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            tanh_cell,
        ) in reversed(self._steps):
            n_active = len(rows)
            d_output = d_hidden[rows] + d_next_hidden[:n_active]
            d_cell = d_next_cell[:n_active] + d_output * output_gate * (
                1 - tanh_cell * tanh_cell
            )
            d_gates = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_output * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate * candidate),
            )
            d_preacts[rows], prev_hidden[rows] = np.concatenate(d_gates, axis=1), hidden
            d_next_hidden[:n_active], d_next_cell[:n_active] = (
                d_preacts[rows] @ self._recurrent.T,
                d_cell * forget_gate,
            )
        return (
            np.hstack([self._inputs, prev_hidden]).T @ d_preacts,
            d_preacts @ self._kernel.T,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
