"""Joins and reshaping along time.

A *history* has one row per key and day on which something changed. An *interval* covers ``day`` until before
``next_update_day``, or for ever if that is null. The windows here run over a key's days, never over its events, so
their size is bounded by the calendar however busy the key is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmill.functions.time import date_range
from lendmill.operators.relational import BROADCAST_ROW_LIMIT, union_all
from lendmill.operators.skew import HotKeySalter, salted_join
from lendmill.workspace import materialize, materialize_with_metrics

# In an interval join, the axis of a key with more intervals than this is cut into cells.
HOT_KEY_MIN_INTERVALS = 32

# The cuts are quantiles of a sample with so many starts for each cell. They only decide how the work is spread.
SAMPLES_PER_BIN = 32

_MAX_DATE = "date'9999-12-31'"
_MAX_END_DAY_EXPR = f"max(coalesce(next_update_day, {_MAX_DATE}))"


def window_by_day(keys: Sequence[str]) -> WindowSpec:
    """Each key's rows in day order. An aggregate over it covers all rows through the current row's day."""
    return Window.partitionBy(*keys).orderBy("day")


def validity_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn a history into intervals: each row holds until the key's next one."""
    return history.withColumn(
        "next_update_day", F.lead("day").over(window_by_day(keys))
    )


def drop_empty_intervals(intervals: DataFrame) -> DataFrame:
    """The intervals that cover at least one day."""
    return intervals.filter("next_update_day is null or next_update_day > day")


def drop_expired_intervals(intervals: DataFrame, since: date | None) -> DataFrame:
    """The intervals that have not ended by ``since``; all of them without one."""
    end = F.col("next_update_day")
    return (
        intervals if since is None else intervals.filter(end.isNull() | (end > since))
    )


def last_day_covered(horizon: date) -> Column:
    """The last day of an interval, or ``horizon`` if that comes first."""
    return F.least(F.expr("date_sub(next_update_day, 1)"), F.lit(horizon))


def date_spine(intervals: DataFrame, horizon: date) -> DataFrame:
    """Repeat each interval's row for every ``day`` that it covers through ``horizon``."""
    days = date_range("day", last_day_covered(horizon))
    return intervals.withColumn("day", F.explode(days)).drop("next_update_day")


def week_number(day: Column) -> Column:
    """The number of a date's seven days, counted from the epoch."""
    return F.floor(F.unix_date(day) / 7).cast("int")


def split_intervals_by_week(intervals: DataFrame, horizon: date) -> DataFrame:
    """Cut intervals into a piece for each numbered ``week`` that they touch through ``horizon``."""
    first = week_number(F.col("day"))
    last = week_number(last_day_covered(horizon))
    piece = {
        "day": F.expr("greatest(day, date_from_unix_date(7 * week))"),
        "next_update_day": F.expr(
            "least(next_update_day, date_from_unix_date(7 * week + 7))"
        ),
    }
    started = drop_empty_intervals(intervals).filter(F.col("day") <= horizon)
    return started.withColumn("week", F.explode(F.sequence(first, last))).withColumns(
        piece
    )


def asof_join(
    rows: DataFrame, keys: Sequence[str], **histories: DataFrame
) -> DataFrame:
    """Give each row the entry of each history that was in force on its ``day``, in one shuffle for all of them.

    Each keyword becomes a struct column with that history's other columns, its own ``day`` included; it is null
    before the first entry. Entries travel whole, so a null in a newer one is not patched from an older one.
    """
    entries = []
    for name, history in histories.items():
        payload = ", ".join(column for column in history.columns if column not in keys)
        entries.append(
            history.dropna(subset=[*keys, "day"]).selectExpr(
                *keys, "day", f"struct({payload}) as {name}"
            )
        )
    stacked = union_all([rows.selectExpr("*", "true as _is_row"), *entries])
    so_far = (
        Window.partitionBy(*keys)
        .orderBy("day", "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_force = {name: F.last(name, ignorenulls=True).over(so_far) for name in histories}
    return stacked.withColumns(in_force).filter("_is_row").drop("_is_row")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    busy_from: int = HOT_KEY_MIN_INTERVALS,
) -> DataFrame:
    """Left-join points to every interval of their key with ``start <= at < end``; a null end is open.

    The three are numeric columns. A plain keyed join would test each point against all of its key's intervals, so
    the axis of a busy key is cut into cells that hold equally many starts, and the cell joins the key. That also
    spreads the key over tasks. The cuts are broadcast if a count shows them to be few, and else joined by shuffle.
    """
    keys = list(keys)
    intervals = intervals.dropna(subset=[*keys, start]).filter(
        f"{end} is null or {end} > {start}"
    )
    covers = f"{start} <= {at} and ({end} is null or {at} < {end})"
    sizes = F.expr("sum(size(_cuts))"), F.expr("max(size(_cuts))")
    grids, (all_cuts, most_cuts) = materialize_with_metrics(
        quantile_boundaries(intervals, keys, start, busy_from), *sizes
    )
    if not all_cuts:
        return _left_join(points, intervals, keys, covers).drop(start, end)

    def with_cuts(rows: DataFrame) -> DataFrame:
        if all_cuts <= BROADCAST_ROW_LIMIT:
            return rows.join(F.broadcast(grids), keys, "left")
        return salted_join(rows, grids, keys, "left")

    points = _with_bin_index(with_cuts(points), "_cell", at, most_cuts).drop("_cuts")
    by_cell = (
        with_cuts(intervals)
        .transform(_with_bin_index, "_first", start, most_cuts)
        .transform(
            _with_bin_index,
            "_last",
            f"coalesce({end}, try_element_at(_cuts, -1))",
            most_cuts,
        )
        .selectExpr(*intervals.columns, "explode(sequence(_first, _last)) as _cell")
    )
    return _left_join(points, materialize(by_cell), [*keys, "_cell"], covers).drop(
        "_cell", start, end
    )


def with_bin_from_boundaries(
    rows: DataFrame, cell: str, position: str, cuts: Sequence[int]
) -> DataFrame:
    """Add as ``cell`` how many of some ascending ``cuts``, of which there is at least one, lie up to a position."""
    listed = F.expr(f"array({', '.join(map(str, cuts))})")
    return _with_bin_index(
        rows.withColumn("_cuts", listed), cell, position, len(cuts)
    ).drop("_cuts")


def _with_bin_index(
    rows: DataFrame, cell: str, position: str, most_cuts: int
) -> DataFrame:
    """Count the ``_cuts`` up to a position, by a binary search that is unrolled to stay within generated code."""
    rows = rows.withColumn(cell, F.lit(0))
    for step in (2**bit for bit in reversed(range(most_cuts.bit_length()))):
        rows = rows.withColumn(
            cell,
            F.expr(
                f"{cell} + if(get(_cuts, {cell} + {step - 1}) <= {position}, {step}, 0)"
            ),
        )
    return rows


def quantile_boundaries(
    intervals: DataFrame, keys: Sequence[str], start: str, busy_from: int
) -> DataFrame:
    """For each busy key, the ascending ``_cuts`` that leave about the square root of its intervals in each cell."""
    sizes = (
        intervals.groupBy(*keys)
        .agg(F.expr("count(*) as _size"))
        .filter(f"_size > {busy_from}")
    )
    ticket = f"shiftrightunsigned(xxhash64({start}), 11) / {2**53}"
    per_cell = "greatest(size(_starts) div ceil(sqrt(_size)), 1)"
    return (
        intervals.join(sizes, list(keys))
        .filter(f"{ticket} * sqrt(_size) < {SAMPLES_PER_BIN}")
        .groupBy(*keys, "_size")
        .agg(F.expr(f"sort_array(collect_set({start})) as _starts"))
        .selectExpr(
            *keys, f"filter(_starts, (cut, place) -> place % {per_cell} = 0) as _cuts"
        )
    )


def interval_overlap_join(
    intervals: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    lanes: HotKeySalter | None = None,
) -> DataFrame:
    """Left-join two tables of intervals day by day, without expanding either into days.

    Intervals are cut wherever the feed changes. On any day, an interval has one piece for each feed row that covers
    the day, with that row's columns, or a single piece with nulls if there is none. Feed rows may overlap. Give the
    feed's ``lanes`` if a key can have any number of them; no task then sees more of a key than its days and one lane.
    """
    feed = drop_empty_intervals(feed.dropna(subset=[*keys, "day"]))
    if lanes is None:
        return intersect(intervals, _fill_gaps(feed, keys), keys)
    longest = feed.groupBy(*keys, "day").agg(
        F.expr(f"{_MAX_END_DAY_EXPR} as next_update_day"), F.expr("true as _covered")
    )
    gaps = _fill_gaps(longest, keys).filter("_covered is null").drop("_covered")
    return intersect(intervals, union_all([feed, gaps]), keys, lanes)


def intersect(
    intervals: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    lanes: HotKeySalter | None = None,
) -> DataFrame:
    """An ``overlay`` with a feed that leaves no gap in any key that it has. Its first ``day`` is null, for open."""
    pieces = timeline.withColumnsRenamed({"day": "_from", "next_update_day": "_until"})
    meet = "coalesce(_from < next_update_day, true) and coalesce(day < _until, true)"
    if lanes is None:
        joined = _left_join(intervals, pieces, keys, meet)
    else:
        dealt = lanes.deal(pieces).withColumn("_met", F.lit(True))
        joined = _left_join(
            lanes.repeat(intervals), dealt, [*keys, "_lane"], meet
        ).filter("_met or not _is_hot")
    cut = {
        "day": F.expr("greatest(day, _from)"),
        "next_update_day": F.expr("least(next_update_day, _until)"),
    }
    return joined.withColumns(cut).drop("_from", "_until", "_lane", "_is_hot", "_met")


def _fill_gaps(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A feed's rows, plus a blank row for each stretch of time that none of the key's rows covers."""
    payload = ", ".join(
        column
        for column in feed.columns
        if column not in {*keys, "day", "next_update_day"}
    )
    window = window_by_day(keys)
    marked = feed.withColumns(
        {
            "_reach_before": F.expr(_MAX_END_DAY_EXPR).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_reach": F.expr(_MAX_END_DAY_EXPR).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_next_start": F.lead("day").over(window),
        }
    )
    pieces = f"""
        stack(
            3,
            true, day, next_update_day, struct({payload}),
            _reach_before is null or _reach_before < day, _reach_before, day, null,
            _next_start is null and _reach < {_MAX_DATE}, _reach, null, null
        ) as (_exists, day, next_update_day, _payload)
    """
    return (
        marked.selectExpr(*keys, pieces)
        .filter("_exists")
        .select(*keys, "day", "next_update_day", "_payload.*")
    )


def _left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Left-join on equal ``keys`` and a further SQL condition, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    same_key = " and ".join(f"{key} = {other}" for key, other in renamed.items())
    joined = left.join(
        right.withColumnsRenamed(renamed),
        F.expr(f"{same_key} and ({condition})"),
        "left",
    )
    return joined.drop(*renamed.values())


def interval_boundary_events(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A row with ``step`` 1 on the day an interval starts, and one with -1 on the day it no longer holds."""
    edges = "inline(array(struct(day, 1 as step), struct(next_update_day as day, -1 as step)))"
    return (
        drop_empty_intervals(intervals)
        .selectExpr(*keys, edges)
        .filter("day is not null")
    )


def count_active_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history of ``covering_rows``: how many of a key's intervals cover a day."""
    steps = (
        interval_boundary_events(intervals, keys)
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    return steps.withColumn(
        "covering_rows", F.sum("step").over(window_by_day(keys))
    ).drop("step")


def merge_consecutive_runs(
    history: DataFrame, keys: Sequence[str], values: Sequence[str], horizon: date
) -> DataFrame:
    """Merge a history into maximal runs of equal ``values``: ``from_day`` through ``to_day``, up to ``horizon``."""
    state = F.struct(*values)
    changes = (
        history.filter(F.col("day") <= horizon)
        .withColumn(
            "_unchanged", state.eqNullSafe(F.lag(state).over(window_by_day(keys)))
        )
        .filter("not _unchanged")
    )
    return validity_intervals(changes, keys).select(
        *keys,
        F.col("day").alias("from_day"),
        last_day_covered(horizon).alias("to_day"),
        *values,
    )
