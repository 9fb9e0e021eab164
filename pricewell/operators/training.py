"""Distributed training of the 6 -> 10 -> 10 -> 1 price network.

MLlib has no neural regressor with these semantics, so the per-shard step is a small
NumPy kernel run inside ``cogroup(...).applyInPandas``. Training proceeds in rounds
(model averaging): every shard of a key starts the round from the key's current
parameters, takes a fixed number of local mini-batch steps, and returns its
parameters and optimizer accumulators; the key's new state is their row-weighted
average. Shards are bounded by ``shard_rows``, so no task ever holds more than one
shard, however large a key is. Their rows are packed once, in order, so that a task
holds seven numbers a row and neither file names nor a copy to sort. Only parameters
travel between rounds, as a table in the shared folder, so a lost executor costs at
most one round's task.

The optimizer is proximal Adagrad (learning rate 0.1, L1 strength 0.001, initial
accumulator 0.1) on squared error summed over each batch of 128 rows, with
Glorot-uniform weights and zero biases. One shard reproduces sequential training.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.schemas import FEATURES
from pricewell.sources.snapshots import write_table

LAYER_SIZES = (6, 10, 10, 1)


@dataclass(frozen=True)
class TrainConfig:
    learning_rate: float = 0.1
    l1: float = 0.001
    initial_accumulator: float = 0.1
    batch_size: int = 128
    steps: int = 5000
    rounds: int = 5
    shard_rows: int = 500_000
    seed: int = 42


# ---- parameter packing ------------------------------------------------------------

def param_count(sizes=LAYER_SIZES) -> int:
    return sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))


def unpack(flat: np.ndarray, sizes=LAYER_SIZES) -> list[tuple[np.ndarray, np.ndarray]]:
    out, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = flat[at:at + a * b].reshape(a, b)
        at += a * b
        out.append((w, flat[at:at + b]))
        at += b
    return out


def pack(layers: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in layers])


def key_seed(seed: int, key: str, *more: int) -> list[int]:
    return [seed, zlib.crc32(key.encode("utf-8")), *more]


def init_params(seed: int, key: str, sizes=LAYER_SIZES) -> np.ndarray:
    """Glorot-uniform weights and zero biases, seeded by (seed, key)."""
    rng = np.random.default_rng(key_seed(seed, key))
    layers = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = math.sqrt(6.0 / (a + b))
        layers.append((rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)))
    return pack(layers)


# ---- the kernel -------------------------------------------------------------------

def forward(flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Network output for rows ``x`` (n x 6)."""
    h = x
    layers = unpack(flat)
    for depth, (w, b) in enumerate(layers):
        h = h @ w + b
        if depth < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def loss_and_grad(flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed squared error of one batch and its gradient (back-propagation)."""
    layers = unpack(flat)
    acts, pre = [x], []
    h = x
    for depth, (w, b) in enumerate(layers):
        z = h @ w + b
        pre.append(z)
        h = np.maximum(z, 0.0) if depth < len(layers) - 1 else z
        acts.append(h)
    err = acts[-1][:, 0] - y
    loss = float(np.sum(err * err))
    delta = (2.0 * err)[:, None]
    grads = []
    for depth in range(len(layers) - 1, -1, -1):
        w, _ = layers[depth]
        grads.append((acts[depth].T @ delta, delta.sum(axis=0)))
        if depth > 0:
            delta = (delta @ w.T) * (pre[depth - 1] > 0)
    return loss, pack(grads[::-1])


def proximal_adagrad_step(flat: np.ndarray, accum: np.ndarray, grad: np.ndarray,
                          lr: float, l1: float) -> None:
    """One in-place proximal Adagrad update with L1 shrinkage."""
    accum += grad * grad
    eta = lr / np.sqrt(accum)
    v = flat - eta * grad
    flat[:] = np.sign(v) * np.maximum(np.abs(v) - eta * l1, 0.0)


def local_steps(flat: np.ndarray, accum: np.ndarray, x: np.ndarray, y: np.ndarray, steps: int,
                cfg: TrainConfig, rng: np.random.Generator) -> None:
    """``steps`` mini-batch steps over rows reshuffled each pass, batches spanning passes."""
    n = len(y)
    if n == 0 or steps <= 0:
        return
    order = rng.permutation(n)
    at = 0
    for _ in range(steps):
        take, need = [], cfg.batch_size
        while need > 0:
            if at == n:
                order, at = rng.permutation(n), 0
            chunk = order[at:at + need]
            take.append(chunk)
            at += len(chunk)
            need -= len(chunk)
        idx = np.concatenate(take)
        _, g = loss_and_grad(flat, x[idx], y[idx])
        proximal_adagrad_step(flat, accum, g, cfg.learning_rate, cfg.l1)


# ---- distributed rounds -----------------------------------------------------------

MIN_SHARDS = 4
AVERAGED_SHARDS = 1000

STATE_SCHEMA = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("params", T.ArrayType(T.DoubleType())),
    T.StructField("accum", T.ArrayType(T.DoubleType())),
])


def assign_shards(rows: DataFrame, shard_rows: int, seed: int) -> DataFrame:
    """Give each row a shard within its key.

    A key gets ``MIN_SHARDS`` shards, or as many of ``shard_rows`` rows as it fills; other
    keys play no part, so a key's model does not depend on what it is trained beside.
    """
    counts = rows.groupBy("model_key").agg(F.count(F.lit(1)).alias("_n"))
    shards = F.greatest(F.lit(MIN_SHARDS), F.ceil(F.col("_n") / F.lit(shard_rows))).cast("int")
    return (rows.join(counts.withColumn("_shards", shards).drop("_n"), "model_key")
            .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "file_name", "line_no"),
                                        F.col("_shards")).cast("int"))
            .drop("_shards"))


PACKED_SCHEMA = "model_key string, shard int, part long, numbers binary"


def pack_shards(sharded: DataFrame, partitions: int) -> DataFrame:
    """Each shard's inputs and labels in (file_name, line_no) order, as a few parts of plain numbers."""
    order = ["model_key", "shard", F.asc_nulls_last("file_name"), F.asc_nulls_last("line_no")]
    return (sharded.repartition(partitions, "model_key", "shard").sortWithinPartitions(*order)
            .select("model_key", "shard", *FEATURES, "label").mapInPandas(_pack, PACKED_SCHEMA))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part, rows in enumerate(batches):
        packed = []
        for (key, shard), group in rows.groupby(["model_key", "shard"], sort=False):
            x = np.nan_to_num(group[FEATURES].to_numpy(dtype=float), nan=0.0)
            packed.append((key, shard, part, np.vstack([x.T, group["label"].to_numpy(dtype=float)]).tobytes()))
        yield pd.DataFrame(packed, columns=["model_key", "shard", "part", "numbers"])


def _unpack_rows(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A shard's inputs (n x 6) and labels from its parts."""
    blocks = [np.frombuffer(b).reshape(len(FEATURES) + 1, -1) for b in parts.sort_values("part")["numbers"]]
    columns = np.concatenate(blocks, axis=1)
    return columns[:-1].T, columns[-1]


def _round_fn(cfg: TrainConfig, steps: int, round_no: int, by_key: dict[str, TrainConfig]):
    def run(parts: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        if state.empty or parts.empty:
            return pd.DataFrame(columns=[f.name for f in STATE_SCHEMA.fields])
        key, shard = str(state["model_key"].iloc[0]), int(state["shard"].iloc[0])
        x, y = _unpack_rows(parts)
        flat = np.array(state["params"].iloc[0], dtype=float)
        accum = np.array(state["accum"].iloc[0], dtype=float)
        rng = np.random.default_rng(key_seed(cfg.seed, key, round_no, shard))
        local_steps(flat, accum, x, y, steps, by_key.get(key, cfg), rng)
        return pd.DataFrame({"model_key": [key], "shard": [shard], "n_rows": [len(y)],
                             "params": [flat.tolist()], "accum": [accum.tolist()]})
    return run


def _init_fn(cfg: TrainConfig):
    def init(keys: pd.DataFrame) -> pd.DataFrame:
        key = str(keys["model_key"].iloc[0])
        return pd.DataFrame({"model_key": [key], "shard": [-1], "n_rows": [0],
                             "params": [init_params(cfg.seed, key).tolist()],
                             "accum": [[cfg.initial_accumulator] * param_count()]})
    return init


def _average(shard_state: pd.DataFrame) -> pd.DataFrame:
    shard_state = shard_state.sort_values("shard")
    w = shard_state["n_rows"].to_numpy(dtype=float)
    p = np.stack([np.asarray(v, dtype=float) for v in shard_state["params"]])
    a = np.stack([np.asarray(v, dtype=float) for v in shard_state["accum"]])
    return pd.DataFrame({"model_key": [shard_state["model_key"].iloc[0]], "shard": [shard_state["shard"].iloc[0]],
                         "n_rows": [int(w.sum())],
                         "params": [(w @ p / w.sum()).tolist()], "accum": [(w @ a / w.sum()).tolist()]})


def _ship_kernel() -> None:
    """Send this module's code with its tasks, so executors need not install the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_networks(rows: DataFrame, work_dir: str, cfg: TrainConfig = TrainConfig(),
                 by_key: dict[str, TrainConfig] | None = None) -> DataFrame:
    """Train one network per ``model_key`` over standardized rows.

    ``rows`` holds model_key, file_name, line_no, the six standardized inputs and the
    standardized ``label``. Returns one row per key: model_key, n_rows and the flat
    parameter vector ``params``. ``by_key`` gives some keys their own learning rate, L1
    strength and batch size.
    """
    spark = rows.sparkSession
    _ship_kernel()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assigned = assign_shards(rows.select("model_key", "file_name", "line_no", *FEATURES, "label"), cfg.shard_rows, cfg.seed)
    sharded_path = write_table(pack_shards(assigned, partitions), f"{work_dir}/shards")
    # Shuffled once and kept, so that a round moves only parameters; a lost part is read again.
    sharded = spark.read.parquet(sharded_path).repartition(partitions, "model_key", "shard").persist(StorageLevel.MEMORY_AND_DISK)
    sharded.count()
    # A second read of the written shards is an independent relation, so joining the
    # layout back to state derived from it is not a self-join.
    layout = spark.read.parquet(sharded_path).select("model_key", "shard").distinct()
    init = (layout.select("model_key").distinct().groupBy("model_key")
            .applyInPandas(_init_fn(cfg), STATE_SCHEMA))
    state = spark.read.schema(STATE_SCHEMA).parquet(write_table(init, f"{work_dir}/state/init"))
    per_round = [cfg.steps // cfg.rounds + (1 if r < cfg.steps % cfg.rounds else 0) for r in range(cfg.rounds)]
    for round_no, steps in enumerate(per_round):
        path = write_table(next_state(sharded, layout, state, cfg, steps, round_no, by_key), f"{work_dir}/state/round={round_no}")
        state = spark.read.schema(STATE_SCHEMA).parquet(path)
    sharded.unpersist()
    return state.select("model_key", "n_rows", "params")


def next_state(sharded: DataFrame, layout: DataFrame, state: DataFrame, cfg: TrainConfig, steps: int, round_no: int,
               by_key: dict[str, TrainConfig] | None = None) -> DataFrame:
    """One round: every shard takes ``steps`` steps from its key's parameters, then they are averaged."""
    spread = layout.join(state.drop("shard"), "model_key")
    shard_state = (sharded.groupBy("model_key", "shard")
                   .cogroup(spread.groupBy("model_key", "shard"))
                   .applyInPandas(_round_fn(cfg, steps, round_no, by_key or {}), STATE_SCHEMA))
    # in two steps, so that no group holds the parameters of more than about a thousand shards
    return (shard_state.groupBy("model_key", F.floor(F.col("shard") / AVERAGED_SHARDS))
            .applyInPandas(_average, STATE_SCHEMA)
            .groupBy("model_key").applyInPandas(_average, STATE_SCHEMA))


def params_to_layers(flat: list[float]) -> list[dict]:
    """Parameters in the registry's layer layout: weights[i][j] joins input i to unit j."""
    return [{"weights": w.tolist(), "bias": b.tolist()} for w, b in unpack(np.asarray(flat))]
