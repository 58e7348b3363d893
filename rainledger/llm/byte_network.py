"""A small convolutional classifier for byte windows, implemented in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token ID used to pad a window past the end of its text.
PADDING = 256


@dataclass
class ByteNetwork:
    """A CNN with byte embeddings, multi-width filter banks, max pooling, ReLU and softmax.

    Each window is a row of token IDs. Filters are applied only at positions where the widest one
    fits, so consecutive windows of a text should overlap by :attr:`overlap` tokens.
    """

    embedding: np.ndarray
    kernels: list[np.ndarray]
    filter_bias: np.ndarray
    head: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters: int,
        dimensions: int,
        random: np.random.Generator,
    ) -> "ByteNetwork":
        """Create a randomly initialized network with ``filters`` filters of each width."""

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return random.standard_normal((fan_in, fan_out), np.float32) * fan_in**-0.5

        return cls(
            embedding=random.standard_normal((PADDING + 1, dimensions), np.float32)
            * 0.5,
            kernels=[init_weights(width * dimensions, filters) for width in widths],
            filter_bias=np.zeros(len(widths) * filters, np.float32),
            head=init_weights(len(widths) * filters, num_classes),
            class_bias=np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as :meth:`gradients`."""
        return [
            self.embedding,
            *self.kernels,
            self.filter_bias,
            self.head,
            self.class_bias,
        ]

    @property
    def overlap(self) -> int:
        """The required window overlap: the maximum filter width minus one."""
        return max(map(len, self.kernels)) // self.embedding.shape[1] - 1

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        tokens, patches, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_features = (grad_logits @ self.head.T) * (features > 0)

        window_idx = np.arange(len(windows))[:, None]
        grad_embedding = np.zeros_like(self.embedding)
        grad_kernels = []
        banks = zip(
            self.kernels,
            feature_maps,
            np.hsplit(grad_features, len(feature_maps)),
            strict=True,
        )
        for kernel, feature_map, grad_pooled in banks:
            max_idx = feature_map.argmax(axis=0)
            max_patches = patches[max_idx, window_idx, : len(kernel)]
            grad_kernels.append(np.einsum("wfi,wf->if", max_patches, grad_pooled))
            grad_patches = (grad_pooled[:, :, None] * kernel.T).reshape(
                -1, self.embedding.shape[1]
            )
            width = len(kernel) // self.embedding.shape[1]
            np.add.at(
                grad_embedding,
                tokens[max_idx, window_idx, :width].ravel(),
                grad_patches,
            )
        grad_head = [features.T @ grad_logits, grad_logits.sum(axis=0)]
        return [grad_embedding, *grad_kernels, grad_features.sum(axis=0), *grad_head]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
        batch_size: int = 64,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam and linear learning rate decay.

        About half of the windows are randomly truncated to simulate short texts.
        """
        first_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        second_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        window_length = windows.shape[1]
        for step in range(1, steps + 1):
            batch_idx = random.integers(len(windows), size=batch_size)
            cutoffs = random.integers(
                self.overlap + 1, 2 * window_length, size=(batch_size, 1)
            )
            truncated = np.where(
                np.arange(window_length) < cutoffs, windows[batch_idx], PADDING
            )
            gradients = self.gradients(truncated, labels[batch_idx])
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for parameter, gradient, first_moment, second_moment in zip(
                self.parameters, gradients, first_moments, second_moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return patch tokens, embeddings and per-bank feature maps, by position and window."""
        tokens = sliding_window_view(windows.T, self.overlap + 1, axis=0)
        shape = (*tokens.shape[:2], -1)
        patches = self.embedding.take(tokens, axis=0).reshape(shape)
        flat = patches.reshape(-1, patches.shape[2])
        feature_maps = [
            (flat[:, : len(kernel)] @ kernel).reshape(shape) for kernel in self.kernels
        ]
        return tokens, patches, feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled features and class probabilities for each window."""
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.head + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
