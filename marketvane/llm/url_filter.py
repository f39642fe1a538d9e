"""Apply allowlists and blocklists of any size to URLs with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and a prefix is an interval in
sort order. Interval endpoints and URLs are sorted together and scanned with a sweep line. Prefixes
nest, so the open intervals form a stack: a start pushes and an end pops. The first sweep finds all
rule hosts that match a URL, and the second finds the longest matching rule path for each of them.

The keys are range-partitioned into slices, and each interval is replicated to the slices it
overlaps. This avoids broadcasting the rules and spreads a skewed host across many tasks.
"""

import base64
import string

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from marketvane.llm.expressions import (
    constant_array,
    count_below,
    pack_input_columns,
    unpack_input_columns,
)
from marketvane.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# These sentinel bytes never occur in UTF-8, so they sort after any continuation of a key.
KEY_END, INTERVAL_END = b"\xfe", b"\xff"
SAMPLES_PER_SLICE = 20


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path; a null path matches all. The longest rule takes precedence, then
    the longer host, then `block`. Rules without a host or verdict are ignored. If no rule matches,
    `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A to Z lowercased, and
    the path from there to `?`, `#` or the end. Both are empty for a null URL or one without
    `://`. Rows are evaluated independently, so duplicates are preserved.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    urls = checkpoint_to_shared_dir(
        pack_input_columns(
            pages,
            url_id=monotonically_increasing_id(),
            host=_ascii_lower(host),
            path=path,
        )
    )
    normalized_rules = checkpoint_to_shared_dir(_normalize_rules(rules))
    matches = _match_longest_path_prefix(
        checkpoint_to_shared_dir(_match_host_rules(urls, normalized_rules)),
        normalized_rules,
    )
    best_matches = matches.groupBy("url_id").agg(F.max("rule").alias("winner"))
    result_df = urls.join(best_matches, "url_id", "left").withColumns(
        {
            "rule": col("winner.name"),
            "verdict": coalesce("winner.verdict", lit(default)),
        }
    )
    return unpack_input_columns(result_df, "host", "path", "rule", "verdict")


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host_col: str) -> Column:
    """Reverse the host's labels, so that `www.example.net` becomes `net.example.www.`"""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key() -> Column:
    return concat("host_key", lit("/"), "path").alias("key")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and build a `rule` struct that sorts by precedence."""
    name = concat("host", "path")
    rule = struct(length(name), length("host"), name.alias("name"), "verdict")
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _reversed_host_key("host").alias("host_key"), "path", rule.alias("rule")
        )
    )


def _match_host_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL and matching rule host, read from the sweep's stack at that URL."""
    (max_labels,) = rules.agg(F.max(regexp_count("host_key", lit(r"\.")))).first()
    events = _sweep_prefix_intervals(
        urls.select(_reversed_host_key("host").alias("key"), "url_id", "path"),
        rules.select(col("host_key").alias("key"), "host_key").distinct(),
    )
    last_host_by_depth = [
        last(when(col("depth") == depth, col("host_key")), True).over(
            _cumulative_window("slice")
        )
        for depth in range(1, (max_labels or 1) + 1)
    ]
    return (
        events.withColumn(
            "stack", F.slice(array(*last_host_by_depth), 1, col("depth").cast("int"))
        )
        .filter("step = 0")
        .select("url_id", "path", explode("stack").alias("host_key"))
    )


def _match_longest_path_prefix(host_matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rule with the longest path prefix for each host match: the last pushed at its depth."""
    events = _sweep_prefix_intervals(
        host_matches.select(_path_key(), "url_id"), rules.select(_path_key(), "rule")
    )
    innermost_rule = last("rule", True).over(_cumulative_window("slice", "depth"))
    return (
        events.withColumn("rule", innermost_rule)
        .filter("step = 0")
        .select("url_id", "rule")
    )


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    return (
        W.partitionBy(*partition_cols)
        .orderBy("key")
        .rowsBetween(W.unboundedPreceding, 0)
    )


def _sweep_prefix_intervals(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return interval starts (`step` 1) and points inside an interval (`step` 0), with the stack `depth`.

    Each point's key is salted with its id, so that equal keys can be split across slices.
    """
    key = col("key").cast("binary")
    points = points.withColumn("key", concat(key, lit(KEY_END), unhex(F.hex("url_id"))))
    prefixes = prefixes.withColumn("key", key)
    boundaries = _compute_range_boundaries(
        points.select("key").union(prefixes.select("key"))
    )

    def slice_index(value: Column) -> Column:
        return count_below(constant_array(boundaries, "binary"), len(boundaries), value)

    end_key = concat(key, lit(INTERVAL_END))
    endpoints = (
        prefixes.withColumn(
            "slice", explode(sequence(slice_index(key), slice_index(end_key)))
        )
        .withColumn("step", explode(array(lit(1), lit(-1))))
        .withColumn("key", when(col("step") > 0, key).otherwise(end_key))
    )
    return (
        points.withColumns({"slice": slice_index(key), "step": lit(0)})
        .unionByName(endpoints, allowMissingColumns=True)
        .withColumn("depth", F.sum("step").over(_cumulative_window("slice")))
        .filter("step >= 0 AND depth > 0")
    )


def _compute_range_boundaries(keys: DataFrame) -> list[str]:
    """Sample base64-encoded boundaries that split the key range into one slice per shuffle partition."""
    sample_size = SAMPLES_PER_SLICE * get_shuffle_partitions(keys.sparkSession)
    sample = sorted(key for (key,) in keys.orderBy(xxhash64("key")).take(sample_size))
    return [
        base64.b64encode(key).decode()
        for key in sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]
