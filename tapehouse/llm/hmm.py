"""A hidden Markov model over symbol sequences, trained by Baum-Welch across partitions.

The recursions are scaled as in Rabiner's tutorial (1989). Each task processes its sequences in
batches, one time step at a time, so each step is a single matrix product.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.arrays import positions_in_runs, chunk_slices, run_offsets
from tapehouse.session import setting
from tapehouse.sources.scratch import eager_shuffle_cleanup

register_pickle_by_value(__name__)

# The dtype of one symbol. A sequence is a non-empty binary value of packed symbols.
SYMBOL = np.dtype("<u4")

_SYMBOLS_PER_PASS = 1 << 18
_BATCH_BYTES = 1 << 20
_ROWS_AT_ONCE = 1 << 11
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``start[k]``, ``transitions[j, k]`` and ``emissions[symbol, k]`` for states j and k.

    ``occupancy`` is the fraction of time steps spent in each state.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    occupancy: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, background: np.ndarray, smoothing: float
    ) -> HiddenMarkovModel:
        """Estimate a model from expected counts stacked as start, transition and emission rows.

        Emissions are interpolated with the ``background`` distribution, with weight ``smoothing``,
        to avoid zero probabilities.
        """
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + counts.shape[1]]
        )
        emission_counts = emission_counts + _PSEUDO_COUNT * background[:, None]
        return cls(
            _normalize(start_counts[0] + _PSEUDO_COUNT),
            _normalize(transition_counts + _PSEUDO_COUNT),
            (1 - smoothing) * _normalize(emission_counts, axis=0)
            + smoothing * background[:, None],
            _normalize(emission_counts.sum(axis=0)),
        )

    def log10_likelihood(self, spark: SparkSession, sequence: Column) -> Column:
        """Return the exact log10 likelihood of each full sequence, marginalized over all state paths."""
        model_broadcast = _broadcast_model(self, spark)

        @F.arrow_udf("double")
        def forward(sequences: pa.Array) -> pa.Array:
            model = HiddenMarkovModel(**model_broadcast.value)
            scores = (
                _forward_pass(model, *chunk)
                for chunk in _unpack_sequences(sequences, 2 * _SYMBOLS_PER_PASS)
            )
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return forward(sequence)


def fit_baum_welch(
    sequences_df: DataFrame,
    background: np.ndarray,
    states: int = 16,
    iterations: int = 8,
    stretch: int | None = None,
    smoothing: float = 0.05,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model to the ``sequence`` column, given the symbol frequencies in ``background``.

    Every iteration scans all symbols. Each task accumulates its expected counts in one matrix, and
    Spark sums the matrices by row. A sequence is trained on as a single chain, which needs memory
    proportional to its length, unless ``stretch`` splits it into segments of that many symbols.

    A task's count matrix is nearly as large as the model regardless of its input size, so the input
    is coalesced to one partition per core. Shuffle size therefore scales with the model size, and
    each iteration's shuffle data is cleaned up before the next.
    """
    spark = sequences_df.sparkSession
    sequences_df = sequences_df.select("sequence").coalesce(
        spark.sparkContext.defaultParallelism
    )
    noise = np.random.default_rng(seed).lognormal(size=(len(background), states))
    # Start with high self-transition probabilities so states quickly specialize in different kinds of text.
    counts = np.vstack(
        [np.ones(states), 1 + 4 * states * np.eye(states), background[:, None] * noise]
    )
    model = HiddenMarkovModel.from_counts(counts, background, smoothing)
    state_cols = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    for _ in range(iterations):
        model_broadcast = _broadcast_model(
            replace(model, emissions=model.emissions.astype(np.float32)), spark
        )
        batch_size_limit = setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
        )
        with eager_shuffle_cleanup(spark), batch_size_limit:
            totals = (
                sequences_df.mapInArrow(
                    partial(_count_partition, model_broadcast, stretch, state_cols),
                    schema,
                )
                .groupBy("row")
                .agg(*(F.sum(name).alias(name) for name in state_cols))
                .toArrow()
            )
        model_broadcast.destroy()
        counts = np.zeros_like(counts)
        counts[totals["row"].to_numpy()] = np.column_stack(
            [totals[name].to_numpy() for name in state_cols]
        )
        model = HiddenMarkovModel.from_counts(counts, background, smoothing)
    return model


def compute_expected_counts(
    model: HiddenMarkovModel,
    symbols: np.ndarray,
    lengths: np.ndarray,
    stretch: int | None = None,
) -> np.ndarray:
    """Run forward-backward on concatenated sequences and return counts in the ``from_counts`` layout."""
    counts = _zero_counts(model)
    _accumulate_counts(counts, model, symbols, lengths, stretch)
    return counts


def _zero_counts(model: HiddenMarkovModel) -> np.ndarray:
    num_symbols, num_states = model.emissions.shape
    return np.zeros((1 + num_states + num_symbols, num_states))


def _accumulate_counts(
    counts: np.ndarray,
    model: HiddenMarkovModel,
    symbols: np.ndarray,
    lengths: np.ndarray,
    stretch: int | None,
) -> None:
    """Add the expected counts to ``counts`` in place, updating emission rows only for observed symbols."""
    stretch = stretch or lengths.max()
    num_segments = -(-lengths // stretch)
    offsets = positions_in_runs(num_segments) * stretch
    symbols, steps, order = _to_time_major(
        symbols, np.minimum(np.repeat(lengths, num_segments) - offsets, stretch)
    )
    is_first_segment = offsets[order] == 0

    transitions = model.transitions.astype(np.float32)
    likelihoods = model.emissions.take(symbols, axis=0).astype(np.float32, copy=False)
    posterior = np.empty_like(likelihoods)
    ones = np.ones((len(transitions), 1), dtype=np.float32)
    prior = np.where(is_first_segment[:, None], model.start, model.occupancy).astype(
        np.float32
    )
    for step in steps:
        prior = prior[: step.stop - step.start]
        likelihoods[step] /= (prior * likelihoods[step]) @ ones
        prior = np.multiply(prior, likelihoods[step], out=posterior[step]) @ transitions

    transition_weights = np.zeros(transitions.shape)
    for next_step, prev_step in pairwise(reversed(steps)):
        active = slice(
            prev_step.start, prev_step.start + next_step.stop - next_step.start
        )
        transition_weights += posterior[active].T @ likelihoods[next_step]
        backward = likelihoods[next_step] @ transitions.T
        posterior[active] *= backward
        likelihoods[active] *= backward

    start_counts = posterior[steps[0]][is_first_segment].sum(axis=0)
    counts[: 1 + len(transition_weights)] += np.vstack(
        [start_counts, transition_weights * transitions]
    )
    _scatter_add_rows(counts, 1 + len(transition_weights) + symbols, posterior)


def _scatter_add_rows(
    counts: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``counts`` at ``row_indices``, which may repeat.

    Uses flat indices because ``np.add.at`` is only fast on 1-D arrays.
    """
    flat_counts = counts.reshape(-1)
    col_indices = np.arange(counts.shape[1])
    for start in range(0, len(row_indices), _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        flat_indices = row_indices[chunk, None] * len(col_indices) + col_indices
        np.add.at(
            flat_counts,
            flat_indices.ravel(),
            values[chunk].astype(flat_counts.dtype).ravel(),
        )


def _broadcast_model(model: HiddenMarkovModel, spark: SparkSession) -> Broadcast:
    """Broadcast the model as plain arrays so executors can deserialize it without this package."""
    return spark.sparkContext.broadcast(vars(model))


def _count_partition(
    shared: Broadcast,
    stretch: int | None,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Python workers are reused, and Arrow's memory pool retains memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    model = HiddenMarkovModel(**shared.value)
    counts = _zero_counts(model)
    for bucket in _bucket_by_length(batches):
        for chunk in _unpack_sequences(bucket, _SYMBOLS_PER_PASS):
            _accumulate_counts(counts, model, *chunk, stretch)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    for rows in np.split(
        nonzero_rows, range(_ROWS_AT_ONCE, len(nonzero_rows), _ROWS_AT_ONCE)
    ):
        yield pa.record_batch([rows, *counts[rows].T], names=["row", *names])


def _bucket_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Buffer sequences by length, yield each bucket once it fills a pass, then flush the remainder.

    A pass takes as many steps as its longest sequence, so similar lengths are batched together.
    """
    buckets = defaultdict(list)
    symbol_counts = Counter()
    for sequence in (value.as_py() for batch in batches for value in batch["sequence"]):
        bucket_id = len(sequence).bit_length()
        buckets[bucket_id].append(sequence)
        symbol_counts[bucket_id] += len(sequence) // SYMBOL.itemsize
        if symbol_counts[bucket_id] >= _SYMBOLS_PER_PASS:
            del symbol_counts[bucket_id]
            yield pa.array(buckets.pop(bucket_id))
    yield pa.array(sorted(chain(*buckets.values()), key=len), pa.binary())


def _forward_pass(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each sequence's log10 likelihood using the scaled forward algorithm.

    The likelihood is the product of the scaling factors.
    """
    symbols, steps, order = _to_time_major(symbols, lengths)
    prior = np.tile(model.start, (len(lengths), 1))
    ones = np.ones(len(model.start))
    log_likelihoods = np.zeros(len(lengths))
    for step in steps:
        joint = prior[: step.stop - step.start] * model.emissions.take(
            symbols[step], axis=0
        )
        scale = joint @ ones
        log_likelihoods[: len(scale)] += np.log10(scale)
        prior = joint @ model.transitions / scale[:, None]
    return log_likelihoods[np.argsort(order)]


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Return the symbols in time-major order, a slice per time step, and the sequence sort order.

    Sequences are sorted by descending length, so those still active at a step always form a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    positions = positions_in_runs(lengths)
    batch_sizes = np.bincount(positions)
    offsets = run_offsets(batch_sizes)
    packed = np.empty_like(symbols)
    packed[offsets[positions] + np.repeat(np.argsort(order), lengths)] = symbols
    return (
        packed,
        list(map(slice, offsets.tolist(), (offsets + batch_sizes).tolist())),
        order,
    )


def _unpack_sequences(
    sequences: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(symbols, lengths)`` in chunks of about ``size`` symbols, without splitting a sequence."""
    lengths = pc.binary_length(sequences).to_numpy().astype(np.int64) // SYMBOL.itemsize
    for chunk in chunk_slices(lengths, size):
        yield np.frombuffer(b"".join(sequences[chunk].to_pylist()), SYMBOL).astype(
            np.intp
        ), lengths[chunk]


def _normalize(values: np.ndarray, axis: int = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
