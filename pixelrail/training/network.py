"""The fixed layer set the training presets use, as numpy passes.

This is the per-worker step of distributed training: Spark moves rows and
parameters, this module turns one mini-batch into a parameter update. A
network keeps all of its parameters, and its optimiser state, in flat float32
vectors, so a worker ships one array and averaging is element-wise.

Layers: 2-D convolution (valid padding, square kernel and stride, ReLU), max
pooling, dense (ReLU), a variational autoencoder layer (leaky-ReLU encoder and
decoder, identity latent mean, Bernoulli reconstruction) and a softmax output
with negative log-likelihood. Weights start Xavier-normal, biases at zero.
Updaters: Nesterov momentum and RMSProp, both with L2 on weights and an
optional inverse learning-rate decay. RMSProp's scaled step is shared out over
the rows of the mini-batch, the convention its presets' rates were chosen for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LEAK = 0.01  # slope of leaky ReLU for negative inputs
RMS_EPS = 1e-8
LOGVAR_LIMIT = 20.0  # latent log-variance is clipped to +-this, so exp() stays finite
F32 = np.float32
UPDATE_RUN = 1 << 16  # parameters updated at once
SCORED_ROWS = 200  # rows scored at once
SMALL_PRODUCT, SHORT_SUM = 1_000_000, 100
STRIP_VALUES = 1 << 16  # values that kernels meet at once, about
PRETRAIN, SUPERVISED = "pretrain", "supervised"


def _leaky(z):
    return np.maximum(z, F32(LEAK) * z)


def _leaky_grad(z):
    return np.where(z > 0, F32(1.0), F32(LEAK))


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _through(x, w):
    """``x @ w``. With a few rows in ``x``, products of up to SMALL_PRODUCT multiplications are
    added up: a larger one would first copy all of ``w``."""
    step = SMALL_PRODUCT // max(1, x.shape[0] * w.shape[1])
    if step >= len(w) or step < SHORT_SUM:
        return x @ w
    out = x[:, :step] @ w[:step]
    for start in range(step, len(w), step):
        out += x[:, start : start + step] @ w[start : start + step]
    return out


def _back(d, w):
    """``d @ w.T``, in the order that reads ``w`` as it lies."""
    return (w @ d.T).T


@dataclass
class Product:
    """The gradient ``left.T @ right`` of a weight matrix, computed a few rows at a time where
    it is used: with few examples it is far larger than its factors."""

    left: np.ndarray
    right: np.ndarray

    def rows(self, start=None, end=None):
        return self.left[:, start:end].T @ self.right


class Layer:
    """Parameter shapes, forward and backward pass of one layer."""

    out_shape: tuple[int, ...]

    def shapes(self) -> list[tuple[tuple[int, ...], bool, int, int]]:
        """``(shape, is_weight, fan_in, fan_out)`` per parameter array."""
        raise NotImplementedError

    def forward(self, p, x):
        raise NotImplementedError

    def backward(self, p, cache, dy, need_dx):
        raise NotImplementedError


def _turned(x):
    """``(n, c, h, w)`` of an array that lies in memory as ``(h, w, n, c)``, where convolution
    and pooling touch long runs of values; and the other way round."""
    return x.transpose(2, 3, 0, 1)


class Conv(Layer):
    def __init__(self, in_shape, n_out, k, stride):
        c, h, w = in_shape
        self.c, self.k, self.s, self.n_out = c, k, stride, n_out
        self.oh, self.ow = (h - k) // stride + 1, (w - k) // stride + 1
        self.in_shape = in_shape
        self.out_shape = (n_out, self.oh, self.ow)

    def shapes(self):
        kk = self.k * self.k
        return [((self.n_out, self.c * kk), True, self.c * kk, self.n_out * kk), ((self.n_out,), False, 0, 0)]

    def _strips(self, x):
        """Some rows of the output at a time, with the values that each kernel meets there and
        a last row of ones for the bias: few enough to stay in the processor's cache. The next
        rows take the same memory."""
        n, size = x.shape[-1], self.k * self.k * self.c
        seen = sliding_window_view(x, (self.k, self.k), axis=(0, 2))[:: self.s, :, :: self.s].transpose(4, 5, 1, 0, 2, 3)
        step = min(self.oh, max(1, STRIP_VALUES // (size * self.ow * n)))
        held = np.ones((size + 1) * step * self.ow * n, dtype=F32)
        for start in range(0, self.oh, step):
            some = seen[:, :, :, start : start + step]
            cols = held[-(size + 1) * some[0, 0, 0].size :].reshape(size + 1, -1)
            cols[:-1].reshape(some.shape)[...] = some
            yield start, start + some.shape[3], cols

    def _by_place(self, w):
        """Weights ``(k * k * c, n_out)`` from their stored order ``(n_out, c * k * k)``."""
        return w.reshape(self.n_out, self.c, -1).transpose(2, 1, 0).reshape(-1, self.n_out)

    def forward(self, p, x):
        w, b = p
        x = np.ascontiguousarray(x.transpose(2, 1, 3, 0))  # what a kernel's place meets lies together
        kernels = np.vstack([self._by_place(w), b])
        y = np.empty((self.oh, self.ow, x.shape[-1], self.n_out), dtype=F32)
        for start, end, cols in self._strips(x):
            some = y[start:end].reshape(-1, self.n_out)
            np.matmul(cols.T, kernels, out=some)
            np.maximum(some, 0, out=some)
        return _turned(y), (x, y)

    def backward(self, p, cache, dy, need_dx):
        w, _ = p
        x, y = cache
        n, k, s = x.shape[-1], self.k, self.s
        dy, kernels = _turned(dy), self._by_place(w)
        dw = np.zeros((len(kernels) + 1, self.n_out), dtype=F32)
        dx = np.zeros_like(x) if need_dx else None
        for start, end, cols in self._strips(x):
            dz = (dy[start:end] * (y[start:end] > 0)).reshape(-1, self.n_out)
            dw += cols @ dz
            if need_dx:
                met = (kernels @ dz.T).reshape(k, k, self.c, end - start, self.ow, n).transpose(0, 1, 3, 2, 4, 5)
                for i in range(k):
                    for j in range(k):
                        dx[i + s * start : i + s * (end - 1) + 1 : s, :, j : j + s * (self.ow - 1) + 1 : s] += met[i, j]
        stored = dw[:-1].reshape(-1, self.c, self.n_out).transpose(2, 1, 0).reshape(w.shape)
        return (dx.transpose(3, 1, 0, 2) if need_dx else None), [stored, dw[-1]]


class MaxPool(Layer):
    def __init__(self, in_shape, k, stride):
        c, h, w = in_shape
        self.k, self.s, self.in_shape = k, stride, in_shape
        self.oh, self.ow = (h - k) // stride + 1, (w - k) // stride + 1
        self.out_shape = (c, self.oh, self.ow)

    def shapes(self):
        return []

    def _view(self, x, place):
        i, j = divmod(place, self.k)
        return x[i : i + self.s * (self.oh - 1) + 1 : self.s, j : j + self.s * (self.ow - 1) + 1 : self.s]

    def forward(self, p, x):
        x = _turned(x)
        best = self._view(x, 0).copy()
        arg = np.zeros(best.shape, dtype=np.uint8)  # the first of the largest values
        for place in range(1, self.k * self.k):
            seen = self._view(x, place)
            # Places rise, so the largest is the last that was better.
            np.maximum(arg, (seen > best) * np.uint8(place), out=arg)
            np.maximum(best, seen, out=best)
        return _turned(best), arg

    def backward(self, p, arg, dy, need_dx):
        c, h, w = self.in_shape
        dy = np.ascontiguousarray(_turned(dy))
        dx = np.zeros((h, w, dy.shape[2], c), dtype=F32)
        for place in range(self.k * self.k):
            if self.s < self.k:
                self._view(dx, place)[...] += dy * (arg == place)
            else:
                np.multiply(dy, arg == place, out=self._view(dx, place))
        return _turned(dx), []


class PooledConv(Layer):
    """Convolution with stride 1, max pooling over squares side by side, and ReLU.

    All places that are pooled together come from one product with the window they share, so
    far fewer values are copied than for one place at a time. Arrays lie in memory as
    ``(c, h, w, n)``: this suits large mini-batches and few maps."""

    def __init__(self, in_shape, n_out, k, pool):
        c, h, w = in_shape
        self.c, self.k, self.pool, self.n_out = c, k, pool, n_out
        self.window = k + pool - 1
        self.oh, self.ow = (h - k + 1) // pool, (w - k + 1) // pool
        self.out_shape = (n_out, self.oh, self.ow)

    def shapes(self):
        kk = self.k * self.k
        return [((self.n_out, self.c * kk), True, self.c * kk, self.n_out * kk), ((self.n_out,), False, 0, 0)]

    def _places(self, window):
        """For each pooled place, the part of ``(..., window, window)`` that its kernel meets."""
        return [window[..., i : i + self.k, j : j + self.k] for i in range(self.pool) for j in range(self.pool)]

    def _kernels(self, w, b):
        """``(places * n_out, values of a window and 1 for the bias)``."""
        out = np.zeros((self.pool**2, self.n_out, self.c * self.window**2 + 1), dtype=F32)
        for place, kernels in enumerate(out):
            self._places(kernels[:, :-1].reshape(self.n_out, self.c, self.window, self.window))[place][...] = w.reshape(self.n_out, self.c, self.k, self.k)
        out[:, :, -1] = b
        return out.reshape(-1, out.shape[2])

    def _strips(self, x):
        """Some rows of the output at a time, with the windows of ``x`` behind them and a last
        row of ones."""
        n, size = x.shape[-1], self.c * self.window**2
        seen = sliding_window_view(x, (self.window, self.window), axis=(1, 2))[:, :: self.pool, :: self.pool].transpose(0, 4, 5, 1, 2, 3)
        step = min(self.oh, max(1, STRIP_VALUES // (size * self.ow * n)))
        for start in range(0, self.oh, step):
            some = seen[:, :, :, start : start + step]
            cols = np.empty((size + 1, some[0, 0, 0].size), dtype=F32)
            cols[:-1].reshape(some.shape)[...] = some
            cols[-1] = 1
            yield slice(start, start + some.shape[3]), cols

    def forward(self, p, x):
        x = np.ascontiguousarray(x.transpose(1, 2, 3, 0))
        kernels = self._kernels(*p)
        y = np.empty((*self.out_shape, x.shape[-1]), dtype=F32)
        first = np.zeros(y.shape, dtype=np.uint8)  # the first of the largest values
        strips = list(self._strips(x))  # to copy them again would take longer than to keep them
        for rows, cols in strips:
            best, *others = (kernels @ cols).reshape(self.pool**2, *y[:, rows].shape)
            arg = np.zeros(best.shape, dtype=np.uint8)
            for place, seen in enumerate(others, 1):
                np.maximum(arg, (seen > best) * np.uint8(place), out=arg)
                np.maximum(best, seen, out=best)
            first[:, rows] = arg
            np.maximum(best, 0, out=y[:, rows])
        return y.transpose(3, 0, 1, 2), (x.shape, strips, y, first)

    def backward(self, p, cache, dy, need_dx):
        shape, strips, y, first = cache
        dy = dy.transpose(1, 2, 3, 0) * (y > 0)
        kernels = self._kernels(*p)
        dw = np.zeros(kernels.shape[::-1], dtype=F32)
        c, h, _, n = shape
        met = np.zeros((c, h, self.window, self.ow, n), dtype=F32) if need_dx else None  # added up by rows of x first
        for rows, cols in strips:
            some, arg = dy[:, rows], first[:, rows]
            dz = np.empty((self.pool**2, *some.shape), dtype=F32)
            for place, own in enumerate(dz):
                np.multiply(some, arg == place, out=own)
            dz = dz.reshape(len(kernels), -1)
            dw += cols @ dz.T
            if need_dx:
                own = (kernels[:, :-1].T @ dz).reshape(c, self.window, self.window, *some.shape[1:])
                for i in range(self.window):
                    for place in range(some.shape[1]):
                        met[:, self.pool * (rows.start + place) + i] += own[:, i, :, place]
        dx = None
        if need_dx:
            dx = np.zeros(shape, dtype=F32)
            for j in range(self.window):
                dx[:, :, j : j + self.pool * (self.ow - 1) + 1 : self.pool] += met[:, :, j]
        by_place = dw.T.reshape(self.pool**2, self.n_out, -1)
        windows = by_place[:, :, :-1].reshape(-1, self.n_out, self.c, self.window, self.window)
        stored = sum(self._places(own)[place] for place, own in enumerate(windows))
        return (dx.transpose(3, 0, 1, 2) if need_dx else None), [stored.reshape(self.n_out, -1), by_place[:, :, -1].sum(axis=0)]


class Dense(Layer):
    def __init__(self, n_in, n_out, relu=True):
        self.n_in, self.n_out, self.relu = n_in, n_out, relu
        self.out_shape = (n_out,)

    def shapes(self):
        return [((self.n_in, self.n_out), True, self.n_in, self.n_out), ((self.n_out,), False, 0, 0)]

    def forward(self, p, x):
        w, b = p
        x2 = x.reshape(x.shape[0], -1)
        z = _through(x2, w) + b
        return (np.maximum(z, 0) if self.relu else z), (x2, z > 0 if self.relu else None, x.shape)

    def backward(self, p, cache, dy, need_dx):
        w, _ = p
        x2, mask, shape = cache
        dz = dy * mask if self.relu else dy
        grads = [Product(x2, dz), dz.sum(axis=0)]
        return (_back(dz, w).reshape(shape) if need_dx else None), grads


class Softmax(Dense):
    """Softmax output; ``backward`` takes the one-hot targets as ``dy``."""

    def __init__(self, n_in, n_out):
        super().__init__(n_in, n_out, relu=False)

    def forward(self, p, x):
        z, cache = super().forward(p, x)
        z = z - z.max(axis=1, keepdims=True)
        e = np.exp(z)
        return e / e.sum(axis=1, keepdims=True), cache

    def loss_and_backward(self, p, cache, probs, y, need_dx):
        n = max(len(y), 1)
        loss = float(-np.sum(y * np.log(np.clip(probs, 1e-12, 1.0))) / n)
        dx, grads = super().backward(p, cache, (probs - y) / F32(n), need_dx)
        return loss, dx, grads


class VAE(Layer):
    """Variational autoencoder layer.

    In a supervised pass it outputs the latent mean. Its own unsupervised
    step (``pretrain``) maximises the evidence lower bound with one latent
    sample per row and a Bernoulli reconstruction of its input.
    """

    def __init__(self, n_in, encoder, n_latent, decoder):
        self.n_in, self.encoder, self.n_latent, self.decoder = n_in, list(encoder), n_latent, list(decoder)
        self.out_shape = (n_latent,)
        enc = [n_in] + self.encoder
        dec = [n_latent] + self.decoder + [n_in]
        self._enc_dims = list(zip(enc[:-1], enc[1:]))
        self._dec_dims = list(zip(dec[:-1], dec[1:]))

    def shapes(self):
        out = []
        for a, b in self._enc_dims:
            out += [((a, b), True, a, b), ((b,), False, 0, 0)]
        h = self.encoder[-1] if self.encoder else self.n_in
        out += [((h, self.n_latent), True, h, self.n_latent), ((self.n_latent,), False, 0, 0)]
        out += [((h, self.n_latent), True, h, self.n_latent), ((self.n_latent,), False, 0, 0)]
        for a, b in self._dec_dims:
            out += [((a, b), True, a, b), ((b,), False, 0, 0)]
        return out

    def _split(self, p):
        ne = 2 * len(self._enc_dims)
        return p[:ne], p[ne : ne + 2], p[ne + 2 : ne + 4], p[ne + 4 :]

    @staticmethod
    def _mlp(params, x, leaky_last=True):
        acts, zs = [x], []
        for i in range(0, len(params), 2):
            z = _through(acts[-1], params[i]) + params[i + 1]
            zs.append(z)
            last = i == len(params) - 2
            acts.append(z if (last and not leaky_last) else _leaky(z))
        return acts, zs

    @staticmethod
    def _mlp_back(params, acts, zs, d_out, leaky_last=True, need_dx=True):
        grads = [None] * len(params)
        d = d_out
        for li in range(len(zs) - 1, -1, -1):
            last = li == len(zs) - 1
            dz = d if (last and not leaky_last) else d * _leaky_grad(zs[li])
            grads[2 * li] = Product(acts[li], dz)
            grads[2 * li + 1] = dz.sum(axis=0)
            d = _back(dz, params[2 * li]) if li or need_dx else None
        return d, grads

    def forward(self, p, x):
        enc, mu_p, _, _ = self._split(p)
        x2 = x.reshape(x.shape[0], -1)
        acts, zs = self._mlp(enc, x2)
        h = acts[-1]
        return h @ mu_p[0] + mu_p[1], (acts, zs, h, x.shape)

    def backward(self, p, cache, dy, need_dx):
        enc, mu_p, lv_p, dec = self._split(p)
        acts, zs, h, shape = cache
        dh = _back(dy, mu_p[0])
        dx, g_enc = self._mlp_back(enc, acts, zs, dh) if enc else (dh, [])
        grads = g_enc + [Product(h, dy), dy.sum(axis=0)] + [np.zeros_like(a) for a in lv_p] + [np.zeros_like(a) for a in dec]
        return (dx.reshape(shape) if need_dx else None), grads

    def pretrain(self, p, x, rng):
        """Negative ELBO per row and its gradient for every parameter of the layer."""
        enc, mu_p, lv_p, dec = self._split(p)
        x2 = x.reshape(x.shape[0], -1)
        n = max(x2.shape[0], 1)
        acts, zs = self._mlp(enc, x2)
        h = acts[-1]
        mu = h @ mu_p[0] + mu_p[1]
        lv_raw = h @ lv_p[0] + lv_p[1]
        lv = np.clip(lv_raw, -LOGVAR_LIMIT, LOGVAR_LIMIT)
        sd = np.exp(0.5 * lv)
        eps = rng.standard_normal(mu.shape).astype(F32)
        z = mu + sd * eps
        d_acts, d_zs = self._mlp(dec, z, leaky_last=False)
        logits = d_acts[-1]
        prob = _sigmoid(logits)
        bce = np.maximum(logits, 0) + np.log(1 + np.exp(-np.abs(logits))) - x2 * logits
        kl = 0.5 * (mu * mu + np.exp(lv) - 1.0 - lv)
        loss = float((bce.sum() + kl.sum()) / n)
        d_logits = (prob - x2) / F32(n)
        dz, g_dec = self._mlp_back(dec, d_acts, d_zs, d_logits, leaky_last=False)
        dmu = dz + mu / F32(n)
        dlv = (dz * eps * 0.5 * sd + 0.5 * (np.exp(lv) - 1.0) / F32(n)) * (np.abs(lv_raw) < LOGVAR_LIMIT)
        dh = _back(dmu, mu_p[0]) + _back(dlv, lv_p[0])
        _, g_enc = self._mlp_back(enc, acts, zs, dh, need_dx=False) if enc else (dh, [])
        grads = g_enc + [Product(h, dmu), dmu.sum(axis=0), Product(h, dlv), dlv.sum(axis=0)] + g_dec
        return loss, grads

    def reconstruct(self, p, x):
        """Bernoulli mean of the reconstruction made at the latent mean."""
        mu, _ = self.forward(p, x)
        d_acts, _ = self._mlp(self._split(p)[3], mu, leaky_last=False)
        return _sigmoid(d_acts[-1])


@dataclass
class Optimiser:
    kind: str  # 'nesterov' or 'rmsprop'
    lr: float
    l2: float
    momentum: float = 0.9
    rms_decay: float = 0.95
    lr_decay: float = 0.0  # inverse policy: lr / (1 + decay * iteration) ** power
    lr_power: float = 0.0

    def rate(self, iteration: int) -> float:
        if self.lr_decay:
            return self.lr / (1.0 + self.lr_decay * iteration) ** self.lr_power
        return self.lr


@dataclass
class Network:
    """Layers, input layout and optimiser of one preset."""

    name: str
    input_shape: tuple[int, ...]  # (channels, height, width) or (n,)
    layers: list[Layer]
    optimiser: Optimiser
    column_major: bool = False  # features list x outer, y inner
    pretrain: bool = False
    backprop: bool = True
    seed: int = 0
    _slices: list = field(default_factory=list, repr=False)

    def __post_init__(self):
        pos, self._slices = 0, []
        weights = []
        for layer in self.layers:
            entry = []
            for shape, is_w, fi, fo in layer.shapes():
                size = int(np.prod(shape))
                entry.append((pos, pos + size, shape))
                weights.append((pos, pos + size, is_w, fi, fo))
                pos += size
            self._slices.append(entry)
        self.size = pos
        self._weights = weights
        self.l2_mask = np.zeros(pos, dtype=F32)
        for lo, hi, is_w, _, _ in weights:
            if is_w:
                self.l2_mask[lo:hi] = 1.0

    @property
    def n_in(self) -> int:
        return int(np.prod(self.input_shape))

    @property
    def n_out(self) -> int:
        return int(np.prod(self.layers[-1].out_shape))

    def init(self) -> np.ndarray:
        """Xavier-normal weights (variance 2 / (fan_in + fan_out)), zero biases."""
        rng = np.random.default_rng(self.seed)
        flat = np.zeros(self.size, dtype=F32)
        for lo, hi, is_w, fi, fo in self._weights:
            if is_w:
                flat[lo:hi] = rng.normal(0.0, np.sqrt(2.0 / (fi + fo)), hi - lo)
        return flat

    def views(self, flat: np.ndarray) -> list[list[np.ndarray]]:
        return [[flat[lo:hi].reshape(shape) for lo, hi, shape in entry] for entry in self._slices]

    def layer_span(self, i: int) -> tuple[int, int]:
        entry = self._slices[i]
        return (entry[0][0], entry[-1][1]) if entry else (0, 0)

    def shape_input(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=F32)
        if len(self.input_shape) == 1:
            return x
        c, h, w = self.input_shape
        return x.reshape(-1, c, w, h).transpose(0, 1, 3, 2) if self.column_major else x.reshape(-1, c, h, w)

    def _forward(self, params, x, upto=None):
        caches, a = [], x
        for layer, p in zip(self.layers[:upto], params[:upto]):
            a, cache = layer.forward(p, a)
            caches.append(cache)
        return a, caches

    def _by_block(self, score, x):
        """``score`` of all rows, a few at a time: layers between hold far more than a row."""
        return np.concatenate([score(self.shape_input(x[start : start + SCORED_ROWS])) for start in range(0, max(len(x), 1), SCORED_ROWS)])

    def predict(self, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
        params = self.views(flat)
        return self._by_block(lambda block: self._forward(params, block)[0], x)

    def reconstruct(self, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
        params = self.views(flat)
        i = self._vae_index()
        return self._by_block(lambda block: self.layers[i].reconstruct(params[i], self._forward(params, block, i)[0]), x)

    def encode(self, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Latent means of the autoencoder layer."""
        params, end = self.views(flat), self._vae_index() + 1
        return self._by_block(lambda block: self._forward(params, block, end)[0], x)

    def _vae_index(self) -> int:
        for i, layer in enumerate(self.layers):
            if isinstance(layer, VAE):
                return i
        raise ValueError(f"{self.name} has no autoencoder layer")

    def _supervised(self, flat, x, y) -> tuple[float, list[list]]:
        """Loss on the targets, and the gradients of every layer's arrays."""
        params = self.views(flat)
        out, caches = self._forward(params, x)
        found = [None] * len(self.layers)
        loss, d, found[-1] = self.layers[-1].loss_and_backward(params[-1], caches[-1], out, y, len(self.layers) > 1)
        for i in range(len(self.layers) - 2, -1, -1):
            d, found[i] = self.layers[i].backward(params[i], caches[i], d, i > 0)
        return loss, found

    def _pretrain(self, flat, x, rng, i) -> tuple[float, list]:
        params = self.views(flat)
        a, _ = self._forward(params, x, i)
        return self.layers[i].pretrain(params[i], a, rng)

    def gradients(self, flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
        """Supervised loss and its gradient (without L2) as a flat vector."""
        loss, found = self._supervised(flat, x, y)
        return loss, self._joined(dict(enumerate(found)))

    def pretrain_gradients(self, flat, x, rng, i):
        loss, found = self._pretrain(flat, x, rng, i)
        return loss, self._joined({i: found})

    def _joined(self, found: dict[int, list]) -> np.ndarray:
        grad = np.zeros(self.size, dtype=F32)
        for i, arrays in found.items():
            for (lo, hi, _), a in zip(self._slices[i], arrays):
                grad[lo:hi] = (a.rows() if isinstance(a, Product) else a).reshape(-1)
        return grad

    def update(self, flat, state, grad, iteration, rows):
        """One optimiser step in place, from the mean gradient of ``rows`` examples."""
        for i, entry in enumerate(self._slices):
            self._update_layer(flat, state, i, [grad[lo:hi] for lo, hi, _ in entry], iteration, rows)

    def _update_layer(self, flat, state, i, arrays, iteration, rows):
        """An optimiser step for one layer, in runs of parameters that stay in the processor's
        cache from the first operation to the last."""
        for (lo, hi, shape), grad in zip(self._slices[i], arrays):
            width = shape[1] if isinstance(grad, Product) else 1
            step = max(1, UPDATE_RUN // width)
            grad = grad if isinstance(grad, Product) else grad.reshape(-1)
            for start in range(0, (hi - lo) // width, step):
                g = grad.rows(start, start + step).reshape(-1) if isinstance(grad, Product) else grad[start : start + step]
                at = lo + start * width
                self._move(flat[at : at + len(g)], state[at : at + len(g)], g, len(shape) > 1, iteration, rows)

    def move(self, p, s, grad, is_weight, iteration, rows):
        """An optimiser step for one parameter array, given as a vector like its gradient."""
        for start in range(0, len(p), UPDATE_RUN):
            run = slice(start, start + UPDATE_RUN)
            self._move(p[run], s[run], grad[run], is_weight, iteration, rows)

    def _move(self, p, s, g, is_weight, iteration, rows):
        opt = self.optimiser
        lr, l2 = F32(opt.rate(iteration)), F32(opt.l2)
        if opt.kind == "nesterov":
            mu = F32(opt.momentum)
            a = g * lr
            if is_weight:
                a += p * (lr * l2)
            # p += (1 + mu) * new - mu * old, where new = mu * old - a
            old = s * mu
            p -= old
            np.subtract(old, a, out=s)
            p += np.multiply(s, 1 + mu, out=old)
        elif opt.kind == "rmsprop":
            d, share = F32(opt.rms_decay), F32(1 / max(rows, 1))
            a = g * g
            a *= 1 - d
            s *= d
            s += a
            np.sqrt(s, out=a)
            a += F32(RMS_EPS)
            np.divide(g, a, out=a)
            a *= lr * share
            # Weight decay stays outside the scaling, which would blow it up to full
            # steps for parameters without a gradient.
            if is_weight:
                p *= 1 - l2 * share
            p -= a
        else:
            raise ValueError(f"unknown optimiser {opt.kind}")

    @property
    def phases(self) -> tuple[str, ...]:
        """The training phases of the preset, in order."""
        return (PRETRAIN,) * self.pretrain + (SUPERVISED,) * self.backprop

    def step(self, flat, state, x, y, iteration, rng, phase=SUPERVISED) -> float:
        """Fit one mini-batch in place: the autoencoder layers on their own input,
        or all layers on the targets."""
        if phase == SUPERVISED:
            loss, found = self._supervised(flat, x, y)
            for i, arrays in enumerate(found):
                self._update_layer(flat, state, i, arrays, iteration, len(x))
            return loss
        loss = 0.0
        for i, layer in enumerate(self.layers):
            if isinstance(layer, VAE):
                loss, arrays = self._pretrain(flat, x, rng, i)
                self._update_layer(flat, state, i, arrays, iteration, len(x))
        return loss
