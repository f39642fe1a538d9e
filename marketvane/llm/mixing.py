"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Of all per-document sampling rates that give each source its target word count, this picks those
closest in relative entropy to using every document once. The rates are exponential tilts,
`min(max_copies, exp(tilt * size))`, with one tilt per source. Longer documents are therefore
upsampled or downsampled first, which affects the fewest documents. The tilts minimize the convex
dual, and each Newton step takes a single aggregation across all sources.

Rates are rounded to integer copy counts by Pareto order sampling (Rosen, 1997), with a cutoff
where each source meets its target. A document's copy count then depends only on its own row, so
texts are not shuffled. The exception is a large group of rows tied on priority at the cutoff,
such as duplicates of one row, which is sorted so that it can be split.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    max_by,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marketvane.llm.expressions import (
    constant_array,
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from marketvane.operators.ordering import (
    RANGE_ID_COL,
    assign_range_partitions,
    add_cumulative_sums,
)
from marketvane.runtime import checkpoint_to_shared_dir

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 100
RATE_TOLERANCE = 1e-6
PRIORITY_LEVELS, LEVELS_PER_SLICE = 2**16, 2**8
# Rows tied on priority are rounded together unless their words exceed this fraction of the target.
LARGE_GROUP_FRACTION = 1e-3
# In double precision, exp(MAX_TILT) overflows to infinity and exp(-MAX_TILT) underflows to zero.
MAX_TILT = 1000.0


def build_mixing_plan(
    docs_df: DataFrame, weights: Weights, *, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies`.

    Sizes are word counts. `budget` times the total word count is allocated to sources according
    to `weights`, either a mapping or a function that builds one from the sorted sources. Omitted
    sources have weight 0. Each target is capped at `max_copies` times the source's size, and the
    excess is redistributed by weight. Raises `ValueError` for more than `MAX_SOURCES` sources.

    Each source is within half a document of its target, or within half of `LARGE_GROUP_FRACTION`
    of it if that is larger. Null is treated as a regular source and sorts last. Texts without
    words get exactly one copy. Duplicate rows are counted separately and may differ by one copy.
    The result is deterministic regardless of input order.
    """
    sizes_df = checkpoint_to_shared_dir(
        docs_df.select("doc_id", *(c.alias(n) for n, c in _sampling_columns().items()))
    )
    plan_df = _with_copies(
        sizes_df, _fit_source_params(sizes_df, weights, budget, max_copies), max_copies
    )
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs_df: DataFrame, weights: Weights, *, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return the mixed corpus, with each row repeated per its `copies` in `build_mixing_plan`."""
    packed_df = pack_input_columns(docs_df, **_sampling_columns())
    source_params = _fit_source_params(
        checkpoint_to_shared_dir(packed_df.select(*_sampling_columns())),
        weights,
        budget,
        max_copies,
    )
    plan_df = _with_copies(packed_df, source_params, max_copies)
    return unpack_input_columns(
        plan_df.select("*", explode(array_repeat(lit(0), col("copies"))))
    )


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `total` by weight, redistributing any excess over a source's cap to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source)]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            float(caps[source]), total * weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


@dataclass
class _SourceParams:
    """Sampling parameters for one source. `low` and `high` bracket the tilt that meets `target`.

    Rates are rounded up for priorities through `cutoff`, and for `spare` words of the next priority.
    """

    source: Source
    source_size: int
    target: float
    tilt: float = 0.0
    low: float = 0.0
    high: float = 0.0
    cutoff: int = -1
    spare: float = 0.0

    def start(self, max_copies: int) -> bool:
        """Initialize the tilt's bracket. Return True if the tilt is already determined."""
        if not 0 < self.target < max_copies * self.source_size:
            self.tilt = MAX_TILT if self.target > 0 else -MAX_TILT
            return True
        self.low, self.high = sorted([0.0, math.log(self.target / self.source_size)])
        return False

    def step(self, expected_words: float, curvature: float) -> bool:
        """Take a Newton step, or bisect if it leaves the bracket. Return True if already converged.

        The gradient of the dual is `expected_words - target`. Using the difference of their
        logarithms instead gives the same root in fewer iterations.
        """
        if abs(expected_words - self.target) <= RATE_TOLERANCE * self.target:
            return True
        if expected_words < self.target:
            self.low = self.tilt
        else:
            self.high = self.tilt
        step = (
            expected_words * math.log(self.target / expected_words) / curvature
            if curvature
            else math.inf
        )
        in_bracket = self.low <= self.tilt + step <= self.high
        self.tilt = self.tilt + step if in_bracket else (self.low + self.high) / 2
        return False


def _sampling_columns() -> dict[str, Column]:
    hash_bits = shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 12)
    return {
        "source": col("source").cast("string"),
        "size": regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
        "draw": (hash_bits + 0.5) / 2.0**52,
    }


def _fit_source_params(
    sizes_df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> list[_SourceParams]:
    histogram_df = checkpoint_to_shared_dir(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = dict(
        histogram_df.groupBy("source").agg(F.sum("words")).take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources; group them more coarsely"
        )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_shares(
        budget * sum(source_sizes.values()),
        weights(sources) if callable(weights) else weights,
        {source: max_copies * source_sizes[source] for source in sources},
    )
    source_params = [
        _SourceParams(source, source_sizes[source], targets[source])
        for source in sources
    ]
    _solve_tilts(
        histogram_df,
        [params for params in source_params if not params.start(max_copies)],
        max_copies,
    )
    cutoff_rows = _compute_rounding_cutoffs(
        _with_rates(sizes_df, source_params, max_copies)
    ).collect()
    cutoffs = {row["source"]: row.asDict() for row in cutoff_rows}
    return [
        replace(params, **cutoffs.get(params.source, {})) for params in source_params
    ]


def _solve_tilts(
    histogram_df: DataFrame, unsolved: list[_SourceParams], max_copies: int
) -> None:
    expected_words = col("words") * col("rate")
    curvature = when(col("rate") < max_copies, expected_words * col("size")).otherwise(
        0.0
    )
    for _ in range(MAX_NEWTON_STEPS):
        if not unsolved:
            return
        rates_df = _with_rates(histogram_df, unsolved, max_copies)
        sums = (
            rates_df.groupBy("source")
            .agg(F.sum(expected_words), F.sum(curvature))
            .collect()
        )
        moments = {source: values for source, *values in sums}
        unsolved = [
            params for params in unsolved if not params.step(*moments[params.source])
        ]
    raise RuntimeError(f"The rates did not converge in {MAX_NEWTON_STEPS} steps")


def _with_rates(
    sizes_df: DataFrame, source_params: Sequence[_SourceParams], max_copies: int
) -> DataFrame:
    """Inner join rows to their source's parameters and add the sampling `rate`."""
    params_schema = """struct<source: string, source_size: long, target: double, tilt: double,
        cutoff: long, spare: double>"""
    params_cols = inline(
        constant_array([vars(params) for params in source_params], params_schema)
    )
    params_df = (
        sizes_df.sparkSession.range(0, 1, 1, 1)
        .select(params_cols)
        .withColumnRenamed("source", "name")
    )
    joined_df = sizes_df.join(
        broadcast(params_df), col("source").eqNullSafe(col("name"))
    )
    uncapped_rate = exp(col("tilt") * col("size"))
    return joined_df.withColumn("rate", least(uncapped_rate, lit(float(max_copies))))


def _rounding_priority() -> Column:
    """Return a row's priority for rounding up (lowest first), or null if its rate is an integer."""
    fraction, draw = col("rate") % 1, col("draw")
    odds_numerator = draw * (1 - fraction)
    priority = floor(
        PRIORITY_LEVELS * odds_numerator / (odds_numerator + (1 - draw) * fraction)
    )
    return when(fraction > 0, priority)


def _compute_rounding_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Compute the `cutoff` and `spare` word count that bring each source closest to its target."""
    priorities_df = rates_df.groupBy(
        "source", "target", _rounding_priority().alias("priority")
    ).agg(
        count("*").alias("rows"),
        F.sum("size").alias("optional"),
        F.sum(col("size") * floor("rate")).alias("certain"),
    )
    priority, optional_words, target = map(col, ("priority", "optional", "target"))
    sort_key = coalesce(priority, lit(PRIORITY_LEVELS + 1))
    ranges_df = checkpoint_to_shared_dir(priorities_df).withColumn(
        RANGE_ID_COL, floor(sort_key / LEVELS_PER_SLICE)
    )
    shortfall = expr("target - certain_total - (optional_so_far - optional)")
    cumulative_df = add_cumulative_sums(
        ranges_df, ["source"], [sort_key], ["optional", "certain"]
    )

    should_split = (col("rows") > 1) & (optional_words > LARGE_GROUP_FRACTION * target)
    round_up_group = ~should_split & (col("lacking") >= optional_words / 2)
    cutoff_struct = struct(
        when(round_up_group, priority).otherwise(priority - 1).alias("cutoff"),
        when(should_split, col("lacking")).otherwise(0.0).alias("spare"),
    )
    return (
        cumulative_df.withColumn("lacking", shortfall)
        .filter("lacking > 0 AND priority IS NOT NULL")
        .groupBy("source")
        .agg(max_by(cutoff_struct, priority).alias("cut"))
        .select("source", "cut.*")
    )


def _with_copies(
    sizes_df: DataFrame, source_params: Sequence[_SourceParams], max_copies: int
) -> DataFrame:
    rates_df = _with_rates(sizes_df, source_params, max_copies)
    rounded_df = rates_df.withColumn(
        "rounded_up", _rounding_priority() <= col("cutoff")
    )
    if any(params.spare for params in source_params):
        needs_tiebreak = _rounding_priority().eqNullSafe(col("cutoff") + 1) & (
            col("spare") > 0
        )
        rounded_df = rounded_df.filter(~needs_tiebreak).unionByName(
            _break_rounding_ties(rates_df.filter(needs_tiebreak))
        )
    copies = floor("rate") + when(col("rounded_up"), 1).otherwise(0)
    return rounded_df.withColumn("copies", copies.cast("int"))


def _break_rounding_ties(tied_df: DataFrame) -> DataFrame:
    """Mark tied rows as `rounded_up` until their source's `spare` words are used up.

    Identical rows are interchangeable, so their input partition ID (`origin`) is added to the sort
    key to spread them across tasks.
    """
    order_cols = ["draw", "size", "origin"]
    partitioned_df = assign_range_partitions(
        tied_df.withColumn("origin", spark_partition_id()), ["source", *order_cols]
    )
    cumulative_df = add_cumulative_sums(
        checkpoint_to_shared_dir(partitioned_df), ["source"], order_cols, ["size"]
    )
    return cumulative_df.selectExpr(
        *tied_df.columns, "size_so_far - size / 2 <= spare AS rounded_up"
    )
