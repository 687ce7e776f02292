"""A small convolutional classifier over sequences of symbols, in NumPy.

A symbol's vector is the mean of one or more embedding rows.  Filters of several widths
slide over a sequence; the largest response of each filter anywhere in it feeds a
logistic layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .labelled import sigmoid


@dataclass
class MaxConvolution:
    """The network: embeddings, filters by width and place, biases and the output layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, dimensions, filters)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float = 0.0

    training = False  # also note where each filter responds most

    def responses(self, vectors: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Largest response of each filter in each sequence, and where it is.

        ``ids`` numbers the vector of every symbol; symbols with zero vectors, one less than the
        widest filter, follow each sequence, which must not be empty.  A filter is applied to each
        distinct symbol once per place; sliding it then only adds looked-up rows.
        """
        largest, places, within = [], [], np.stack((starts, ends), 1).ravel()
        for width, filters in ((len(f), f) for f in self.filters):
            total = (vectors @ filters[0])[ids]
            for k in range(1, width):
                total[:-k] += (vectors @ filters[k])[ids[k:]]
            top = np.maximum.reduceat(total, within, axis=0)[::2]
            largest.append(top)
            if self.training:
                places.append(np.stack([a + total[a:b].argmax(0) for a, b in zip(starts, ends)]))
        return np.concatenate(largest, 1), places

    def margins(self, largest: np.ndarray) -> np.ndarray:
        """Log odds from the filters' largest responses."""
        return (np.maximum(largest + self.bias, 0) @ self.out + self.out_bias).astype(np.float64)

    def parameters(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([*[p.ravel() for p in (self.embedding, *self.filters, self.bias, self.out)], [self.out_bias]])

    def with_parameters(self, values: np.ndarray) -> MaxConvolution:
        """A network of the same shape with other weights, ordered as ``parameters`` returns them."""
        shapes = [p.shape for p in (self.embedding, *self.filters, self.bias, self.out)]
        cuts = np.cumsum([np.prod(shape) for shape in shapes])
        embedding, *filters, bias, out = [
            v.reshape(shape).astype(np.float32) for v, shape in zip(np.split(values, cuts), shapes)]
        return MaxConvolution(embedding, filters, bias, out, float(values[-1]))

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int, batch: int = 32,
            rate: float = 0.01) -> None:
        """Logistic loss by Adam, and plain steps for the embedding rows.

        A sequence is (embedding rows of its distinct symbols, number of each symbol in it).
        Only where a filter responds most does anything flow back.
        """
        rng, self.training = np.random.default_rng(0), True
        widest, dimensions = max(map(len, self.filters)), self.embedding.shape[1]
        dense = [*self.filters, self.bias, self.out]
        moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in dense], 0
        for _ in range(epochs):
            order = rng.permutation([i for i, (_, ids) in enumerate(sequences) if len(ids)])
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                sizes = np.array([len(sequences[i][1]) for i in chosen])
                shift = np.array([0, *[len(sequences[i][0]) for i in chosen]]).cumsum()
                rows = np.concatenate([sequences[i][0] for i in chosen])
                ids = np.concatenate([x for i, s in zip(chosen, shift)
                                      for x in (sequences[i][1] + s, [len(rows)] * (widest - 1))])
                ends = (sizes + widest - 1).cumsum() - widest + 1
                vectors = np.vstack((self.embedding[rows].mean(1), np.zeros((1, dimensions), np.float32)))
                largest, places = self.responses(vectors, ids, ends - sizes, ends)
                slope = ((sigmoid(self.margins(largest)) - labels[chosen]) / len(chosen)).astype(np.float32)
                hidden = np.maximum(largest + self.bias, 0)
                into = slope[:, None] * self.out * (hidden > 0)
                grads, changed, change, first = [np.zeros_like(f) for f in self.filters], [], [], 0
                for filters, grad, place in zip(self.filters, grads, places):
                    g = into[:, first:first + filters.shape[2]]
                    first += filters.shape[2]
                    for k in range(len(filters)):
                        inside = place + k < ends[:, None]
                        symbol, gk = np.where(inside, ids[place + k], 0), np.where(inside, g, 0)
                        grad[k] += np.einsum("tf,tfd->df", gk, vectors[symbol])
                        changed.append(symbol.ravel())
                        change.append((gk[:, :, None] * filters[k].T[None]).reshape(-1, dimensions))
                np.add.at(self.embedding, rows[np.concatenate(changed)],
                          -20 * rate * np.concatenate(change)[:, None] / rows.shape[1])
                step += 1
                for p, (m, v), grad in zip(dense, moments, [*grads, into.sum(0), hidden.T @ slope]):
                    m += 0.1 * (grad - m)
                    v += 0.001 * (grad * grad - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                self.out_bias -= rate * float(slope.sum())
        self.training = False


def new_network(symbols: int, widths: tuple, dimensions: int, filters: int) -> MaxConvolution:
    """A network with small random weights; equal arguments give equal networks."""
    rng = np.random.default_rng(0)
    return MaxConvolution(
        rng.normal(0, 0.1, (symbols, dimensions)).astype(np.float32),
        [rng.normal(0, 0.1, (w, dimensions, filters)).astype(np.float32) for w in widths],
        np.zeros(filters * len(widths), np.float32), rng.normal(0, 0.1, filters * len(widths)).astype(np.float32))
