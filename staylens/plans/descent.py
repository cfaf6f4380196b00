"""Distributed training of small neural networks, for loss functions that Spark ML does not support.

Rows are hash-partitioned into shards, and the shard count depends only on the row count. In each epoch, every
shard trains a local copy of the weights and the copies are averaged (federated averaging; McMahan et al.,
"Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017). The model is therefore
identical on any cluster and file layout. The rows are shuffled once; after that, only weights are transferred.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import ticket
from staylens.plans.arrays import summarize_tasks
from staylens.plans.scratch import materialize
from staylens.plans.sizing import choose_partition_count

# One weight matrix per layer, with the bias in the last row. Hidden layers use ReLU; the output layer is linear.
Layers = list[np.ndarray]

EPOCHS = 6
SHARD_ROWS = 10_000
# Target shards serialized per task, and maximum shards per file (each file is buffered in full).
SHARDS_PER_TASK = 16
SHARDS_PER_FILE = 2
# Each epoch splits a shard into this many minibatches, so that every row is used exactly once.
STEPS_PER_EPOCH = 80
LEARNING_RATE = 0.01
# Weights are quantized to multiples of this before averaging, so that summation order cannot affect the result.
WEIGHT_QUANTIZATION_STEP = 2.0**-20


def init_layers(sizes: Sequence[int], seed: int) -> Layers:
    """Initialize random weights for a network with the given layer sizes."""
    rng = np.random.default_rng(seed)
    return [
        rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
        for fan_in, fan_out in pairwise(sizes)
    ]


def forward(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    """Run the forward pass and return the inputs followed by each layer's activations."""
    activations = [inputs]
    for layer in layers:
        output = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(output if layer is layers[-1] else output.clip(0))
    return activations


def backward(
    layers: Layers, activations: list[np.ndarray], grad_output: np.ndarray
) -> Layers:
    """Backpropagate the loss gradient at the network's output and return each layer's gradient."""
    gradients = []
    for layer, inputs in zip(layers[::-1], activations[-2::-1], strict=True):
        gradients.append(np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)]))
        if layer is not layers[0]:
            grad_output = grad_output @ layer[:-1].T * (inputs > 0)
    return gradients[::-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def adam_direction(
    exp_avg: np.ndarray, exp_avg_sq: np.ndarray, grad: np.ndarray, step: int
) -> np.ndarray:
    """Update the first and second moment estimates in place and return the bias-corrected Adam direction."""
    buffer = grad - exp_avg
    exp_avg += np.multiply(buffer, 0.1, out=buffer)
    np.subtract(np.square(grad, out=buffer), exp_avg_sq, out=buffer)
    exp_avg_sq += np.multiply(buffer, 0.01, out=buffer)
    np.sqrt(np.divide(exp_avg_sq, 1 - 0.99**step, out=buffer), out=buffer)
    buffer += 1e-8
    return np.divide(exp_avg / (1 - 0.9**step), buffer, out=buffer)


def _train_shard(
    start: Layers,
    unpack,
    gradients,
    rate: float,
    decay: float,
    seed: int,
    shard: pa.RecordBatch,
):
    """Run one AdamW epoch on a shard; return its row count and the quantized weights scaled by that count."""
    layers = [layer.copy() for layer in start]
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    columns = unpack(shard)
    shuffled_idx = np.random.default_rng(seed).permutation(len(shard))
    for step, batch_idx in enumerate(
        filter(len, np.array_split(shuffled_idx, STEPS_PER_EPOCH)), 1
    ):
        layer_grads = gradients(layers, *(column[batch_idx] for column in columns))
        for layer, (exp_avg, exp_avg_sq), grad in zip(
            layers, moments, layer_grads, strict=True
        ):
            layer -= rate * (
                adam_direction(exp_avg, exp_avg_sq, grad, step) + decay * layer
            )
    return (
        len(shard),
        *(
            len(shard)
            * WEIGHT_QUANTIZATION_STEP
            * np.rint(layer / WEIGHT_QUANTIZATION_STEP)
            for layer in layers
        ),
    )


def _serialize_shard(examples: pa.Table) -> pa.Table:
    """Serialize a shard as one compressed Arrow stream, sorted so that row order is independent of partitioning."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, examples.schema, options=options) as stream:
        stream.write_table(examples.sort_by("_lot").combine_chunks())
    return pa.table({"rows": [sink.getvalue().to_pybytes()]})


def shard_examples(
    examples: DataFrame, keys: Sequence[str], num_examples: int, seed: int
) -> DataFrame:
    """Hash-partition the examples by their unique `keys` and materialize one serialized row per shard."""
    num_shards = num_examples // SHARD_ROWS + 1
    sharded_df = examples.withColumn("_lot", ticket("training order", seed, *keys))
    sharded_df = sharded_df.withColumn(
        "_shard", F.pmod("_lot", F.lit(num_shards)).cast("int")
    )
    num_partitions = min(
        num_shards, max(choose_partition_count(examples), num_shards // SHARDS_PER_TASK)
    )
    by_shard = sharded_df.repartitionById(num_partitions, "_shard").groupBy("_shard")
    return materialize(
        by_shard.applyInArrow(_serialize_shard, "rows binary"), SHARDS_PER_FILE
    )


def per_shard(improve: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Apply `improve` to each shard produced by `shard_examples`, deserializing one shard at a time."""
    for batch in batches:
        for serialized_shard in batch["rows"]:
            (shard,) = pa.ipc.open_stream(serialized_shard.as_py())
            yield improve(shard)


def train_network(
    examples: DataFrame,
    keys: Sequence[str],
    layers: Layers,
    unpack: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    gradients: Callable[..., Layers],
    seed: int,
    decay: float = 0.0,
) -> Layers:
    """Train the network on all examples, which `keys` must uniquely identify.

    `unpack` converts a batch to arrays with one row per example, and `gradients(layers, *arrays)`
    returns the gradient of a minibatch's loss.
    """
    shards_df = shard_examples(examples, keys, examples.count(), seed)
    for epoch in range(EPOCHS):
        learning_rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        train_fn = partial(
            _train_shard, layers, unpack, gradients, learning_rate, decay, seed + epoch
        )
        if (
            summary := summarize_tasks(shards_df, partial(per_shard, train_fn))
        ) is None:
            break
        num_rows, *weighted_sums = summary
        layers = [weighted_sum / num_rows for weighted_sum in weighted_sums]
    return layers
