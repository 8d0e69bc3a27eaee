"""Mini-batches of several workers that start a round from the same parameters.

With Nesterov momentum a step is linear in parameters, optimiser state and gradient. The
weights of a dense layer are then what they would be without any gradient, which all workers
share, plus a sum over a worker's own examples so far: ``inputs.T @ errors``. So the largest
layer is read once for the examples of all workers, and written once a round. The result is
that of one worker after the other, but for rounding."""

from __future__ import annotations

import numpy as np

from pixelrail.training.network import Dense, Network, Product

F32 = np.float32
#: Weights from which it is worth while to share a layer.
WIDE = 100_000


def wide_layer(net: Network) -> int | None:
    """The place of a dense layer that holds most parameters of a network with Nesterov momentum."""
    if net.optimiser.kind != "nesterov":
        return None
    wide = [i for i, layer in enumerate(net.layers) if type(layer) is Dense and layer.n_in * layer.n_out >= max(WIDE, net.size // 2)]
    return wide[0] if wide else None


class Learner:
    """One worker: its own copy of all arrays but the wide weights, and what it adds to those."""

    def __init__(self, net: Network, vector: np.ndarray, wide: int, batches: list):
        self.net, self.wide, self.batches, self.losses = net, wide, batches, []
        copies = [[[a if (i, j) == (wide, 0) else a.copy() for j, a in enumerate(arrays)] for i, arrays in enumerate(net.views(part))] for part in (vector[: net.size], vector[net.size :])]
        self.params, self.states = copies
        layer = net.layers[wide]
        self.inputs, self.errors = np.empty((0, layer.n_in), F32), np.empty((0, layer.n_out), F32)
        self.moved, self.pushed = np.empty((0, 1), F32), np.empty((0, 1), F32)  # share of each example in weights and state

    def below(self, step: int) -> np.ndarray:
        """What the wide layer gets from the next mini-batch."""
        x, self.targets = self.batches[step]
        out, self.caches = self.net._forward(self.params, self.net.shape_input(x), self.wide)
        self.shape = out.shape
        self.x = out.reshape(len(x), -1)
        return self.x

    def above(self, z: np.ndarray) -> np.ndarray:
        """The error of the wide layer's output, from the part of it that all workers share."""
        net, layers, params = self.net, self.net.layers, self.params
        z = z + (self.x @ self.inputs.T) @ (self.moved * self.errors) + params[self.wide][1]
        out, caches = np.maximum(z, 0), []
        for layer, p in zip(layers[self.wide + 1 :], params[self.wide + 1 :], strict=True):
            out, cache = layer.forward(p, out)
            caches.append(cache)
        self.grads = [None] * len(layers)
        loss, d, self.grads[-1] = layers[-1].loss_and_backward(params[-1], caches[-1], out, self.targets, True)
        self.losses.append(loss)
        for i in range(len(layers) - 2, self.wide, -1):
            d, self.grads[i] = layers[i].backward(params[i], caches[i - self.wide - 1], d, True)
        self.dz = d * (z > 0)
        return self.dz

    def learn(self, dx: np.ndarray, iteration: int) -> None:
        """Finish the step, given the shared part of the error below the wide layer."""
        net, opt = self.net, self.net.optimiser
        if self.wide:
            d = (dx + (self.dz @ (self.moved * self.errors).T) @ self.inputs).reshape(self.shape)
            for i in range(self.wide - 1, -1, -1):
                d, self.grads[i] = net.layers[i].backward(self.params[i], self.caches[i], d, i > 0)
        self.grads[self.wide] = [None, self.dz.sum(axis=0)]
        for params, states, grads in zip(self.params, self.states, self.grads, strict=True):
            for p, s, g in zip(params, states, grads, strict=True):
                if g is not None:
                    g = g.rows() if isinstance(g, Product) else g
                    net.move(p.reshape(-1), s.reshape(-1), g.reshape(-1), p.ndim > 1, iteration, len(self.x))
        lr, mu = opt.rate(iteration), opt.momentum
        self.inputs, self.errors = np.concatenate([self.inputs, self.x]), np.concatenate([self.errors, self.dz])
        new = np.repeat(F32([0, 1]), [len(self.moved), len(self.x)])[:, None]
        moved, pushed = (np.concatenate([a, np.zeros((len(self.x), 1), F32)]) for a in (self.moved, self.pushed))
        self.pushed = mu * pushed - lr * (new + opt.l2 * moved)
        self.moved = moved - mu * pushed + (1 + mu) * self.pushed


def fit_together(net: Network, vector: np.ndarray, shares: list[list], iteration: int, wide: int) -> tuple[np.ndarray, list[list[float]]]:
    """The sum of the vectors that the workers end with, and their losses. ``shares`` holds
    the mini-batches ``(features, labels)`` of each worker."""
    learners = [Learner(net, vector, wide, batches) for batches in shares]
    low, high, shape = net._slices[wide][0]
    weights, state = vector[low:high].copy(), vector[net.size + low : net.size + high].copy()
    total, still = np.zeros_like(vector), np.zeros(high - low, F32)
    for step in range(max(map(len, shares))):
        active = [one for one in learners if len(one.batches) > step]
        cuts = np.cumsum([len(one.batches[step][0]) for one in active])[:-1]
        shared = weights.reshape(shape)
        z = np.concatenate([one.below(step) for one in active]) @ shared
        dz = np.concatenate([one.above(part) for one, part in zip(active, np.split(z, cuts), strict=True)])
        for one, dx in zip(active, np.split(dz @ shared.T, cuts), strict=True):
            one.learn(dx, iteration + step)
        net.move(weights, state, still, True, iteration + step, 1)
        done = [one for one in active if len(one.batches) == step + 1]
        if done:
            inputs = np.concatenate([one.inputs for one in done]).T
            for at, alone, share in ((low, weights, "moved"), (net.size + low, state, "pushed")):
                own = inputs @ np.concatenate([getattr(one, share) * one.errors for one in done])
                total[at : at + high - low] += len(done) * alone + own.reshape(-1)
    for one in learners:
        for start, layers in ((0, one.params), (net.size, one.states)):
            for i, arrays in enumerate(layers):
                for j, ((a, b, _), own) in enumerate(zip(net._slices[i], arrays, strict=True)):
                    if (i, j) != (wide, 0):
                        total[start + a : start + b] += own.reshape(-1)
    return total, [one.losses for one in learners]
