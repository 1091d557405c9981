"""Forward and backward passes for one time step of an LSTM layer.

A layer is a single matrix whose rows hold the kernel, the recurrent weights and the bias. The
columns form four blocks: input gate, forget gate, candidate and output gate.
"""

import numpy as np

# Stored as arrays to avoid a conversion on each call, which is half the cost of a tiny operation.
_HALF = np.array(0.5, np.float32)
_ONE = np.array(1.0, np.float32)

# Number of work buffers a step needs, each with the shape of the hidden state.
N_STEP_BUFFERS = 7

# Initial biases of the four blocks, for a cell that retains its state and one that passes its input through.
LONG_MEMORY_BIASES = (0.0, 1.0, 0.0, 0.0)
SHORT_MEMORY_BIASES = (2.0, -2.0, 0.0, 2.0)


def init_layer(
    rng: np.random.Generator,
    n_inputs: int,
    units: int,
    biases: tuple[float, ...] = LONG_MEMORY_BIASES,
) -> np.ndarray:
    """Initialize a layer with a Glorot kernel, orthogonal recurrent weights and one bias per block."""
    limit = np.sqrt(6 / (n_inputs + 4 * units))
    kernel = rng.uniform(-limit, limit, (n_inputs, 4 * units))
    q, r = np.linalg.qr(rng.standard_normal((4 * units, units)))
    bias = np.repeat(biases, units)
    return np.vstack([kernel, (q * np.sign(r.diagonal())).T, bias])


def make_dropout_mask(samples: np.ndarray, rate: float) -> np.ndarray:
    """Build an inverted dropout mask from uniform samples: 0 with probability ``rate``, else ``1 / (1 - rate)``."""
    rate = samples.dtype.type(rate)
    return (samples >= rate) * (1 / (1 - rate))


def sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= _HALF
    _sigmoid_from_half_logits(values)


def halve_gates(layer: np.ndarray) -> np.ndarray:
    """Copy the layer with its gate parameters halved, for :meth:`LstmStep.forward_halved`. Halving is exact."""
    return layer * np.repeat([_HALF, _HALF, _ONE, _HALF], layer.shape[1] // 4)


def _sigmoid_from_half_logits(half_logits: np.ndarray) -> None:
    np.tanh(half_logits, half_logits)
    half_logits *= _HALF
    half_logits += _HALF


class LstmStep:
    """Buffers for one time step, vectorized over columns: windows of a batch, or separate models.

    Steps run millions of times, so they operate in place. ``sums`` takes the four blocks of
    pre-activations as rows, and holds their gradient after :meth:`backward`.
    """

    def __init__(
        self, prev_cell_state: np.ndarray, hidden: np.ndarray, buffers: np.ndarray
    ):
        self.old_memory = prev_cell_state
        self.hidden = hidden
        (
            self._input,
            self._forget,
            self._spare,
            self._output,
            self._candidate,
            self._squashed,
        ) = buffers[:6]
        self.sums = buffers[:4].reshape(-1, hidden.shape[1])
        self.memory = buffers[6]
        self._input_and_forget = buffers[:2]

    def forward(self) -> None:
        """Compute the cell state (``memory``) and ``hidden`` from ``sums`` and ``old_memory``."""
        np.tanh(self._spare, self._candidate)
        sigmoid_in_place(self.sums)
        self._pass_gates()

    def forward_halved(self) -> None:
        """Run :meth:`forward` in fewer passes, given pre-activations of a layer from :func:`halve_gates`."""
        np.tanh(self._spare, self._candidate)
        _sigmoid_from_half_logits(self._input_and_forget)
        _sigmoid_from_half_logits(self._output)
        self._pass_gates()

    def _pass_gates(self) -> None:
        np.multiply(self._forget, self.old_memory, self.memory)
        self.memory += np.multiply(self._input, self._candidate, self._spare)
        np.tanh(self.memory, self._squashed)
        np.multiply(self._output, self._squashed, self.hidden)

    def backward(self, d_hidden: np.ndarray, d_cell: np.ndarray | None = None) -> None:
        """Overwrite ``sums`` with its gradient and ``d_cell``, if given, with the previous cell state's gradient."""
        d_cell_total = self._output - self.hidden * self._squashed
        d_cell_total *= d_hidden
        if d_cell is not None:
            d_cell_total += d_cell
            np.multiply(d_cell_total, self._forget, d_cell)
        d_candidate = self._input - self._spare * self._candidate
        self.sums *= _ONE - self.sums
        self._input *= d_cell_total * self._candidate
        self._forget *= d_cell_total * self.old_memory
        self._output *= d_hidden * self._squashed
        np.multiply(d_cell_total, d_candidate, self._spare)
