"""A bidirectional gated recurrent network over bytes, in numpy.

Arrays are laid out features first, so that one step works on all strings of a
batch at once. Byte 0 pads strings at their end and counts nowhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, np.float32(0.5), out=x)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


@dataclass
class ByteTagger:
    """Class probabilities for every byte, read from both sides.

    ``inputs`` holds, for each direction, what a byte adds to the update gate,
    reset gate and candidate; ``recurrent`` what the state adds; ``output`` and
    ``bias`` map both states to class scores.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, classes: int, width: int, rng: np.random.Generator) -> ByteTagger:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        return cls(draw(2, 3 * width, 256, scale=0.5), draw(2, 3 * width, width, scale=width**-0.5), draw(classes, 2 * width, scale=0.1), np.zeros(classes, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def _states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Both directions' states after each byte: (steps, 2 * width, strings)."""
        steps, n = data.shape
        width = self.recurrent.shape[2]
        states = np.empty((steps, 2 * width, n), np.float32)
        for way in (0, 1):
            x, u = self.inputs[way], self.recurrent[way]
            h = np.zeros((width, n), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                own = np.take(x, data[t], axis=1)
                past = u @ h
                gates = own[: 2 * width]
                gates += past[: 2 * width]
                _sigmoid(gates)
                new = own[2 * width :]
                new += gates[width:] * past[2 * width :]
                np.tanh(new, out=new)
                if keep is not None:
                    keep.append((way, t, h, gates, new, past[2 * width :]))
                h = new + gates[:width] * (h - new)
                states[t, way * width : (way + 1) * width] = h
        return states

    def probabilities(self, data: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
        """(steps, classes, strings) for bytes of shape (steps, strings)."""
        states = self._states(data) if states is None else states
        scores = self.output @ states
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, classes: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all bytes and its gradients, by backpropagation through time."""
        keep: list = []
        states = self._states(data, keep)
        p = self.probabilities(data, states)
        real = data > 0
        count, width = max(1, int(real.sum())), self.recurrent.shape[2]
        own = p[:, classes, np.arange(len(classes))]
        loss = float(-(np.log(own + 1e-12) * real).sum() / count)
        p[:, classes, np.arange(len(classes))] -= 1
        p *= (real / count).astype(np.float32)[:, None, :]
        d_output = np.einsum("tcn,tsn->cs", p, states, optimize=True)
        d_bias = p.sum(axis=(0, 2))
        d_states = self.output.T @ p
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        changes = np.empty((2, 3 * width, *data.shape), np.float32)
        back = np.zeros((width, data.shape[1]), np.float32)
        for i in range(len(keep) - 1, -1, -1):
            way, t, h, gates, new, past = keep[i]
            if i == len(data) - 1:
                back = np.zeros_like(back)
            z, r = gates[:width], gates[width:]
            d = back + d_states[t, way * width : (way + 1) * width]
            d_new = d * (1 - z) * (1 - new * new)
            change = changes[way, :, t]
            change[:width] = d * (h - new) * z * (1 - z)
            change[width : 2 * width] = d_new * past * r * (1 - r)
            change[2 * width :] = d_new
            through = np.concatenate([change[: 2 * width], d_new * r])
            d_recurrent[way] += through @ h.T
            back = d * z + self.recurrent[way].T @ through
        flat = data.ravel()
        for way in (0, 1):
            for f in range(3 * width):
                d_inputs[way, f] = np.bincount(flat, changes[way, f].ravel(), 256)
        return loss, [d_inputs, d_recurrent, d_output, d_bias]


class Adam:
    """Adaptive steps with a rate that falls to zero over ``steps`` steps."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self.parameters, self.rate, self.steps, self.t = parameters, rate, steps, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.t += 1
        norm = float(np.sqrt(sum(float((g * g).sum()) for g in gradients)))
        rate = self.rate * (1 - (self.t - 1) / self.steps)
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square):
            g = g / max(1.0, norm)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= (rate * (m / (1 - 0.9**self.t)) / (np.sqrt(s / (1 - 0.99**self.t)) + 1e-8)).astype(p.dtype)
