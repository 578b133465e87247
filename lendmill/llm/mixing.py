"""Curriculum-based data mixing, with source weights that change during training.

Training runs from time 0 to time 1. A source's *schedule* lists its weights at evenly spaced times, with linear
interpolation between them. The schedule's integral determines how many words the source contributes, and the integral
up to a given time how many it has contributed by then. Each source's documents are read in the same shuffled order
every epoch, and a document's *position* is the time at which that cumulative word count reaches its midpoint. Sorting
by position interleaves the sources according to their schedules.

Sizes are measured in words, split on ASCII whitespace. Both the sources and their documents are evenly
range-partitioned, so there may be any number of sources and one of them may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.llm.corpus import document_key, deduplicate_by_key, pack_documents
from lendmill.operators.ordered import range_partition_and_sort, running_sum
from lendmill.operators.relational import broadcast_if_small
from lendmill.workspace import materialize, materialize_and_test

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Schedule = Sequence[float]

# The sort key of a mix. It is dropped from the output, but Spark can still sort by it until the rows are materialized.
_MIX_ORDER_COLUMN = "_place_in_lendmill_mix"


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source over the course of training.

    Attributes:
        schedules: Schedules by source name. Use ``None`` for documents with a null source.
        rotation: Default schedules for the remaining sources. They are assigned round-robin over all sources in code
            point order, with the null source last.
        volume: The size of the mix as a multiple of the corpus size.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to the others by weight.
        seed: The seed for shuffling documents within each source.
    """

    schedules: Mapping[str | None, Schedule] = field(default_factory=dict)
    rotation: Sequence[Schedule] = ((1.0,),)
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.rotation or not all(
            weights and min(weights) >= 0
            for weights in (*self.schedules.values(), *self.rotation)
        ):
            raise ValueError(
                "Every source needs a schedule of one or more weights, none of them negative"
            )
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The volume must not be negative, and the epochs must be positive"
            )

    def schedule(self, source: Column, source_index: Column) -> Column:
        """Return a source's schedule as a struct of ``weights`` and cumulative ``areas``."""
        selected = F.array(*map(_integrate_schedule, self.rotation))[
            (source_index % len(self.rotation)).cast("int")
        ]
        for name, schedule in self.schedules.items():
            selected = F.when(
                source.eqNullSafe(name), _integrate_schedule(schedule)
            ).otherwise(selected)
        return selected


def _integrate_schedule(schedule: Schedule) -> Column:
    weights = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    areas = [0.0]
    for left, right in zip(weights, weights[1:]):
        areas.append(areas[-1] + (left + right) / 2 / (len(weights) - 1))
    return F.struct(F.lit(weights).alias("weights"), F.lit(areas).alias("areas"))


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each document's positions in the training mix.

    Returns ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``positions`` and ``n_rows``.

    A document gets one position each time it is sampled. Documents are never split, so a source can miss its target by
    up to half a document. A document with null text or no words has size 0 and is never sampled. A null source is
    treated like any other. Rows with the same id, source and text are one document, with their count in ``n_rows``.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    distinct_docs = docs.groupBy(_mixing_key(), word_count.alias("size")).agg(
        F.count("*").alias("n_rows")
    )
    doc_sizes = materialize(distinct_docs.selectExpr("*", "key.source"))
    targets = _compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), curriculum
    )

    shuffled = range_partition_and_sort(
        doc_sizes, ["source"], [F.xxhash64(F.lit(curriculum.seed), "key"), "key"]
    )
    with_offsets = shuffled.scan(ahead=running_sum("size", include_current=False)).rows
    midpoints = F.expr("""if(size = 0, array(), filter(
        transform(sequence(0L, floor(target / source_size)), epoch -> epoch * source_size + ahead + size / 2),
        middle -> middle < target))""")
    positions = F.transform(
        midpoints,
        lambda midpoint: _invert_schedule_integral(
            F.col("schedule"), midpoint / F.col("target")
        ),
    )
    return with_offsets.join(
        broadcast_if_small(targets), F.expr("source <=> target_source")
    ).select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
        "n_rows",
    )


def explode_training_order(plan: DataFrame) -> DataFrame:
    """Explode ``plan_mix`` output to one row per position, with ``epoch``, ``position`` and word offset ``start``."""
    samples = plan.selectExpr("*", "posexplode(positions) as (epoch, position)").drop(
        "positions"
    )
    return (
        range_partition_and_sort(samples, [], ["position", "key"])
        .scan(start=running_sum("size", include_current=False))
        .rows
    )


def mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, once per position, globally sorted by position and then by id."""
    samples = plan_mix(docs, curriculum).selectExpr(
        "key", "n_rows", "explode(positions) as position"
    )
    samples, has_duplicates = materialize_and_test(samples, F.col("n_rows") > 1)
    packed_docs = pack_documents(docs, _mixing_key())
    sampled_docs = (
        deduplicate_by_key(packed_docs) if has_duplicates else packed_docs
    ).join(samples, "key")
    return (
        sampled_docs.select(
            "row.*", F.struct("position", "key").alias(_MIX_ORDER_COLUMN)
        )
        .orderBy(_MIX_ORDER_COLUMN)
        .drop(_MIX_ORDER_COLUMN)
    )


def materialize_with_sort_keys(mixed: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the materialized output of ``mix`` and the sort keys that restore its training order.

    The input may come directly from ``mix`` or from the files it was written to, and may have been repartitioned
    since. Any other DataFrame keeps its storage order if it is file-backed, or its current row order otherwise.
    """
    if _can_sort(mixed, lambda: F.col(_MIX_ORDER_COLUMN)):
        mixed = materialize(mixed.orderBy(_MIX_ORDER_COLUMN))
    elif not _can_sort(mixed, lambda: mixed.metadataColumn("_metadata")):
        mixed = materialize(mixed)
    metadata = mixed.metadataColumn("_metadata")
    return mixed, [F.length(metadata.file_path), metadata.file_path, metadata.row_index]


def _can_sort(df: DataFrame, get_column: Callable[[], Column]) -> bool:
    try:
        df.orderBy(get_column())
    except AnalysisException:
        return False
    return True


def _mixing_key() -> Column:
    return (
        document_key().withField("source", F.col("source").cast("string")).alias("key")
    )


def _compute_source_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each ``target_source`` with its ``source_size``, ``schedule`` and ``target`` word count.

    The budget is allocated by water-filling: all sources below their cap contribute the same number of words per unit
    of weight. With sources sorted by when they reach their cap, each gives a candidate rate by assuming that all
    earlier ones are capped and dividing up the remaining budget. A wrong assumption can only underestimate the rate,
    so the true rate is the maximum candidate.
    """
    indexed = (
        range_partition_and_sort(sources, [], [F.col("source").asc_nulls_last()])
        .scan(number=running_sum("1", False))
        .rows
    )
    weighted = materialize(
        indexed.withColumn(
            "schedule", curriculum.schedule(F.col("source"), F.col("number"))
        )
        .withColumn("weight", F.element_at("schedule.areas", -1))
        .withColumn("most", F.col("source_size") * float(curriculum.max_epochs))
    )
    budget = curriculum.volume * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = (
        range_partition_and_sort(
            weighted.filter("weight > 0"), [], [F.expr("most / weight"), "number"]
        )
        .scan(used_up=running_sum("most", include_current=False))
        .scan(weight_left=replace(running_sum("weight"), backwards=True))
    )
    rate = (
        running_totals.rows.agg(
            F.max((budget - F.col("used_up")) / F.col("weight_left"))
        ).first()[0]
        or 0.0
    )
    target = F.least("most", F.col("weight") * rate)
    return weighted.select(
        F.col("source").alias("target_source"),
        "source_size",
        "schedule",
        target.alias("target"),
    )


def _invert_schedule_integral(schedule: Column, fraction: Column) -> Column:
    """Return the time at which a schedule's integral reaches ``fraction`` of its total, for 0 < fraction < 1.

    The weight is linear within a segment, so the integral is quadratic. It is solved with the form of the quadratic
    formula that remains valid when the slope is zero.
    """
    weights = schedule["weights"]
    areas = schedule["areas"]
    n_segments = F.size(weights) - 1
    target_area = fraction * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    weight = weights[segment]
    remainder = target_area - areas[segment]
    slope = (weights[segment + 1] - weight) * n_segments
    return segment / n_segments + 2 * remainder / (
        weight + F.sqrt(F.greatest(weight**2 + 2 * slope * remainder, F.lit(0.0)))
    )
