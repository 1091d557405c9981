"""RaBitQ binary quantization of unit vectors, with unbiased cosine similarity estimates (Gao and Long, 2024).

Each vector is randomly rotated and encoded as its sign bits, which identify a normalized hypercube vertex. Its
correction factor is its inner product with that vertex. The vertex's inner product with a query vector, divided
by the factor, is an unbiased estimate of the cosine similarity. Query vectors are quantized to 4 bits per
component with stochastic rounding, which keeps the estimate unbiased.
"""

import math

import numpy as np

_MAX_LEVEL = 15


class Quantizer:
    """Encodes and compares vectors using a shared random rotation."""

    def __init__(self, dimension: int, rng: np.random.Generator):
        self._dimension = dimension
        orthogonal, triangular = np.linalg.qr(
            rng.standard_normal((dimension, dimension))
        )
        self._rotation = orthogonal * np.sign(triangular.diagonal())
        self._dither = rng.random(dimension)
        self.record = np.dtype(
            [
                ("signs", np.uint8, (-(-dimension // 8),)),
                ("factor", "<f4"),
                ("levels", np.uint8, (-(-dimension // 2),)),
                ("step", "<f4"),
            ]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantize each unit vector into a structured record."""
        rotated = unit_vectors @ self._rotation
        codes = np.zeros(len(unit_vectors), self.record)
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(self._dimension)
        codes["step"] = 2 * np.abs(rotated).max(axis=1) / _MAX_LEVEL
        levels = np.floor(
            rotated / codes["step"][:, None] + _MAX_LEVEL / 2 + self._dither
        ).clip(0, _MAX_LEVEL)
        low_nibbles, high_nibbles = np.array_split(levels.astype(np.uint8), 2, axis=1)
        codes["levels"] = low_nibbles
        codes["levels"][:, : high_nibbles.shape[1]] |= high_nibbles << 4
        return codes

    def corrected_corners(self, codes: np.ndarray) -> np.ndarray:
        """Return scaled sign vectors whose inner products with :meth:`rounded_vectors` estimate cosine similarity."""
        signs = (
            np.unpackbits(codes["signs"], axis=1, count=self._dimension).astype(
                np.float32
            )
            * 2
            - 1
        )
        return signs / (codes["factor"][:, None] * math.sqrt(self._dimension))

    def rounded_vectors(self, codes: np.ndarray) -> np.ndarray:
        """Dequantize the 4-bit levels into approximations of the rotated vectors."""
        levels = np.hstack([codes["levels"] & 15, codes["levels"] >> 4])[
            :, : self._dimension
        ]
        return (levels.astype(np.float32) - _MAX_LEVEL / 2) * codes["step"][:, None]

    def error_variances(
        self, codes: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound each code's 1-bit and 4-bit error variances for pairs with similarity of at least ``min_cosine``.

        Both errors are sub-Gaussian. Given the sum ``v`` of the two terms and the 1-bit code's correction factor
        ``f``, the probability of underestimating by ``sqrt(2 v ln(1 / p)) / f`` is at most ``p``.
        """
        squared_residual = np.maximum(1 - codes["factor"] ** 2, 0)
        return (
            squared_residual * (1 - min_cosine**2) / max(self._dimension - 1, 1),
            codes["step"] ** 2 / 4,
        )
