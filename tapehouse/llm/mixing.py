"""Curriculum data mixing with source weights that change over the course of training.

A source's schedule lists its weight at evenly spaced points of training progress from 0 to 1,
with linear interpolation between them. Integrating the schedule gives the source's cumulative
demand for words. Inverting that gives each document's scheduled time, and a range sort on that
time gives the training order. The implementation uses only built-in DataFrame functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import materialize_narrow, deduplicate_by_id, word_count
from tapehouse.llm.ordering import with_offset
from tapehouse.operators.joins import join_lookup
from tapehouse.operators.ranking import with_rank
from tapehouse.sources.scratch import materialize


class DataMixture(NamedTuple):
    """A data mixture, as a per-document summary and as a training stream.

    ``documents`` has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled,
    including repeats), ``source``, and the ``positions`` of its copies. ``stream`` has one row per
    copy: ``doc_id``, ``source``, ``epoch``, ``size``, ``taken``, ``moment`` (its scheduled time),
    and ``position`` (the number of words that precede it in training).
    """

    documents: DataFrame
    stream: DataFrame


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataMixture:
    """Sample ``volume`` times the word count of ``docs`` according to ``schedules``.

    ``schedules`` has the columns ``source`` and ``schedule``. Words are allocated to sources in
    proportion to the integrals of their schedules. Each source is capped at ``max_epochs`` times
    its size; any shortfall is redistributed to the others, and its schedule keeps its shape. Each
    source is shuffled by ``seed`` and repeated as needed, and its final document copy is truncated
    to meet the target word count exactly.

    A null source is treated as a separate source. A source without a schedule contributes nothing,
    and null or negative weights count as 0. Null and empty texts have size 0 and are never sampled.
    Ties in scheduled time are broken by id. Ids are handled as in ``deduplicate_by_id``, extra
    columns are ignored, and empty input returns an empty mixture.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("a mix needs a volume of at least 0 and at least one epoch")
    doc_sizes = materialize(
        deduplicate_by_id(docs.select("doc_id", "source", "text")).select(
            "doc_id", _source_join_key(), word_count().alias("size")
        )
    )
    sources = _with_targets(
        _summarize_sources(doc_sizes, schedules), volume, max_epochs
    )
    doc_offsets = with_offset(
        doc_sizes, "size", [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], ["origin"]
    )
    copies = materialize_narrow(
        _schedule_copies(join_lookup(doc_offsets, sources, ["origin"]), max_epochs)
    )
    stream = materialize_narrow(
        with_offset(copies, "taken", ["moment", "doc_id", "epoch"]).withColumnRenamed(
            "offset", "position"
        )
    )
    doc_usage = stream.groupBy("doc_id").agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    documents = (
        join_lookup(doc_sizes, sources, ["origin"])
        .join(doc_usage, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "origin.source",
            F.coalesce("positions", F.array()).alias("positions"),
        )
    )
    return DataMixture(documents, stream)


def build_ramp_schedules(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Build linear schedules that start uniform and increasingly favor higher-weighted sources.

    ``weights`` are assigned round-robin to the sources, sorted by code point with nulls last. Each
    schedule starts at the minimum weight, and its mean equals the source's assigned weight.
    """
    sources = materialize_narrow(docs.select("source").distinct()).withColumn(
        "all", F.lit(True)
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    start_weight = F.lit(float(min(weights)))
    return with_rank(sources, ["all"], [F.col("source").asc_nulls_last()]).select(
        "source",
        F.array(
            start_weight, 2 * F.lit(list(weights))[weight_index] - start_weight
        ).alias("schedule"),
    )


def apply_training_order(docs: DataFrame, mixture: DataMixture) -> DataFrame:
    """Return the rows of ``docs``, repeated once per copy in ``mixture`` and sorted by position.

    Texts are not truncated: a source's final copy is included if at least half of it was sampled.
    """
    positions = mixture.stream.filter(2 * F.col("taken") >= F.col("size")).select(
        "doc_id", "position"
    )
    doc_rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return doc_rows.join(positions, "doc_id").orderBy("position").select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _summarize_sources(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, plus its ``rates`` and cumulative ``demand`` at each schedule point."""
    raw_rates = F.when(
        F.size("schedule") > 0, F.col("schedule").cast("array<double>")
    ).otherwise(F.lit([0.0]))
    clean_rates = F.transform(
        raw_rates, lambda rate: F.greatest(F.nanvl(rate, F.lit(0.0)), F.lit(0.0))
    )
    rates = F.col("rates")
    n_segments = F.size(rates) - 1
    demand = F.aggregate(
        F.sequence(F.lit(1), n_segments),
        F.lit([0.0]),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (rates[i - 1] + rates[i]) / 2 / n_segments
        ),
    )
    return materialize_narrow(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.groupBy(_source_join_key()).agg(
                F.max("schedule").alias("schedule")
            ),
            "origin",
            "left",
        )
        .withColumn(
            "rates",
            F.when(F.size(clean_rates) > 1, clean_rates).otherwise(
                F.concat(clean_rates, clean_rates)
            ),
        )
        .select("origin", "source_size", "rates", demand.alias("demand"))
        .withColumn("weight", F.element_at("demand", -1))
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no more sources hit their cap."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        next_scale = sources.select(
            F.try_divide(
                F.sum("source_size") * volume
                - F.sum(F.when(is_capped, max_words).otherwise(0.0)),
                F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
            )
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, max_words))
        scale = next_scale


def _schedule_copies(doc_offsets: DataFrame, max_epochs: int) -> DataFrame:
    """Generate the copies needed to meet the targets, each scheduled when demand reaches its midpoint."""
    words_before = F.col("epoch") * F.col("source_size") + F.col("offset")
    demand, rates, midpoint_demand, segment = (
        F.col(name) for name in ("demand", "rates", "need", "span")
    )
    n_segments = F.size(rates) - 1
    # Demand is quadratic within a segment. This form of the quadratic formula also handles a constant rate.
    area = (midpoint_demand - demand[segment]) * n_segments
    sqrt_discriminant = F.sqrt(
        F.greatest(
            rates[segment] ** 2 + 2 * (rates[segment + 1] - rates[segment]) * area,
            F.lit(0.0),
        )
    )
    scheduled_time = (
        segment + 2 * area / (rates[segment] + sqrt_discriminant)
    ) / n_segments
    return (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn(
            "taken", F.least("size", F.round("target").cast("long") - words_before)
        )
        .filter("taken > 0")
        .withColumn(
            "need",
            (words_before + F.col("taken") / 2) / F.round("target") * F.col("weight"),
        )
        .withColumn(
            "span",
            F.size(F.filter(demand, lambda cumulative: cumulative < midpoint_demand))
            - 1,
        )
        .select(
            "doc_id",
            "origin.source",
            "epoch",
            "size",
            "taken",
            scheduled_time.alias("moment"),
        )
    )
