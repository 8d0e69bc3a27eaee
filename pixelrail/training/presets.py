"""The four training presets: layer stacks, optimisers and schedules.

Every value here is a setting of the original training programs and must stay
as it is for comparable runs: batch rows per worker, mini-batches between two
parameter averages, epochs, seed, learning rates, L2 and layer sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pixelrail.training.network import VAE, Conv, Dense, MaxPool, Network, Optimiser, PooledConv, Softmax


@dataclass(frozen=True)
class Schedule:
    batch: int  # rows per mini-batch on one worker
    averaging: int  # mini-batches each worker fits between two averages
    epochs: int
    seed: int = 69


IMAGE_CLASSIFIER = "image_classifier"
AUTOENCODER = "autoencoder"
DIGIT_CLASSIFIER = "digit_classifier"
DIGIT_CLASSIFIER_VAE = "digit_classifier_vae"

# batch, averaging frequency and epochs of each preset
SCHEDULES = {
    IMAGE_CLASSIFIER: Schedule(batch=10, averaging=5, epochs=30),
    AUTOENCODER: Schedule(batch=5, averaging=5, epochs=100),
    DIGIT_CLASSIFIER: Schedule(batch=100, averaging=10, epochs=100),
    DIGIT_CLASSIFIER_VAE: Schedule(batch=100, averaging=5, epochs=100),
}


def image_classifier(n_labels: int, side: int = 22, hidden: int = 50) -> Network:
    """22x22 grey image: conv 5x5 stride 2 (200 maps) -> max pool 3 stride 2 ->
    dense 200 -> VAE (100, 100 -> 50) -> softmax over the labels."""
    conv = Conv((1, side, side), 4 * hidden, 5, 2)
    pool = MaxPool(conv.out_shape, 3, 2)
    n_pool = pool.out_shape[0] * pool.out_shape[1] * pool.out_shape[2]
    layers = [
        conv,
        pool,
        Dense(n_pool, 4 * hidden),
        VAE(4 * hidden, [2 * hidden, 2 * hidden], hidden, [2 * hidden, 2 * hidden]),
        Softmax(hidden, n_labels),
    ]
    opt = Optimiser("nesterov", lr=0.001, l2=0.0005, momentum=0.9)
    return Network(IMAGE_CLASSIFIER, (1, side, side), layers, opt, column_major=True, pretrain=True, backprop=True, seed=69)


def autoencoder(n_in: int = 784) -> Network:
    """784 grey values -> VAE (300, 300, 300 -> 100 -> 300, 300, 300), Bernoulli
    reconstruction; unsupervised only."""
    layers = [VAE(n_in, [300, 300, 300], 100, [300, 300, 300])]
    opt = Optimiser("rmsprop", lr=1e-2, l2=1e-4, rms_decay=0.95)
    return Network(AUTOENCODER, (n_in,), layers, opt, pretrain=True, backprop=False, seed=69)


def digit_classifier(n_classes: int = 10) -> Network:
    """28x28 digit: conv 5x5 (20) -> pool 2 -> conv 5x5 (20) -> pool 2 -> softmax."""
    c1 = PooledConv((1, 28, 28), 20, 5, pool=2)
    c2 = PooledConv(c1.out_shape, 20, 5, pool=2)
    n_pool = c2.out_shape[0] * c2.out_shape[1] * c2.out_shape[2]
    layers = [c1, c2, Softmax(n_pool, n_classes)]
    opt = Optimiser("nesterov", lr=0.005, l2=0.0005, momentum=0.9, lr_decay=0.001, lr_power=0.75)
    return Network(DIGIT_CLASSIFIER, (1, 28, 28), layers, opt, pretrain=False, backprop=True, seed=69)


def digit_classifier_vae(n_classes: int = 10) -> Network:
    """28x28 digit: conv 5x5 stride 2 (100) -> max pool 3 stride 2 -> dense 500
    -> VAE (300, 300 -> 60), pre-trained -> softmax."""
    conv = Conv((1, 28, 28), 100, 5, 2)
    pool = MaxPool(conv.out_shape, 3, 2)
    n_pool = pool.out_shape[0] * pool.out_shape[1] * pool.out_shape[2]
    layers = [conv, pool, Dense(n_pool, 500), VAE(500, [300, 300], 60, [300, 300]), Softmax(60, n_classes)]
    opt = Optimiser("rmsprop", lr=1e-2, l2=1e-4, rms_decay=0.95)
    return Network(DIGIT_CLASSIFIER_VAE, (1, 28, 28), layers, opt, pretrain=True, backprop=True, seed=69)


BUILDERS = {
    IMAGE_CLASSIFIER: image_classifier,
    AUTOENCODER: autoencoder,
    DIGIT_CLASSIFIER: digit_classifier,
    DIGIT_CLASSIFIER_VAE: digit_classifier_vae,
}

_BUILT: dict[tuple[str, tuple], Network] = {}


def network(preset: str, *args) -> Network:
    """The preset's network, built once per process (workers reuse it across
    tasks; only its flat parameter vector travels)."""
    key = (preset, args)
    if key not in _BUILT:
        _BUILT[key] = BUILDERS[preset](*args)
    return _BUILT[key]
