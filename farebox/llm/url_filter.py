"""URL allowlists and blocklists, shipped to executors as Bloom filter cascades to avoid a join."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    col,
    concat,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farebox.functions.basics import ColumnOrName, array_literal
from farebox.llm.bloom_cascade import Cascade
from farebox.llm.columns import (
    ascii_lower,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from farebox.session import write_and_reread

ALLOW, BLOCK = "allow", "block"

# Cascades for this many rules take about 8 MB against ten billion URLs. Larger rule sets need multiple passes.
RULES_PER_PASS = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL has no host."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small list of (verdict, host, path) tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules]
    return spark.range(1).select(
        inline(array_literal(rows, "struct<verdict:string,host:string,path:string>"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule``, and the resulting ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule wins, and block rules win ties. ``rule`` is the concatenated host and path. If no
    rule matches or the URL is null, ``rule`` is null and the verdict is ``default``. Rows are evaluated
    independently, so duplicates are preserved, empty input gives empty output, and ``pages`` is never shuffled.

    A null rule path is treated as empty, and any verdict other than ``allow`` blocks. A rule listed as both allow
    and block blocks. Rules with no host, or with a non-empty path that doesn't start with ``/``, never match.

    The cascades are exact only for the URLs currently in ``pages``, so it must return the same rows when recomputed.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW!r} or {BLOCK!r}, got {default!r}."
        )
    rules = write_and_reread(_keyed(rules), "url_rules")
    num_passes = math.ceil(rules.count() / rules_per_pass)

    best_col = unique_column_name(pages, "best")
    pages = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    matched_df = pages.withColumn(
        best_col, lit(None).cast("struct<length:int,blocks:boolean,rule:string>")
    )
    for pass_index in range(num_passes):
        if pass_index:
            matched_df = write_and_reread(matched_df, "judged_urls")
        rule_batch = rules.where(pmod(xxhash64("key"), num_passes) == pass_index)
        matched_df = matched_df.withColumn(
            best_col, greatest(best_col, _best_matching_rule(pages, rule_batch))
        )

    best_match = col(best_col)
    verdict = (
        when(best_match.isNull(), default)
        .when(best_match["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    result = struct(best_match["rule"].alias("rule"), verdict.alias("verdict"))
    return with_struct_fields(matched_df, result, ["rule", "verdict"]).drop(best_col)


def _keyed(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule, with its lookup ``key``, the key's ``shape`` and a ``blocks`` flag."""
    host = ascii_lower("host")
    path = null_to_empty("path")
    shape = struct(
        size(split(host, r"\.")).alias("labels"), length(path).alias("chars")
    )
    return (
        rules.where(host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/")))
        .groupBy(concat(host, path).alias("key"), shape.alias("shape"))
        .agg(bool_or(~col("verdict").eqNullSafe(ALLOW)).alias("blocks"))
    )


def _best_matching_rule(pages: DataFrame, rules: DataFrame) -> Column:
    """Return the highest-priority rule matching a row's ``host`` and ``path``, or null if none matches.

    A URL has one candidate key per rule shape (number of host labels, path prefix length). One cascade separates
    rule keys from all other candidate keys in the corpus, and a second separates block rules from allow rules.
    """
    shapes = [shape.asDict() for shape in rules.select("shape.*").distinct().collect()]
    candidates = transform(
        array_literal(shapes, "struct<labels:int,chars:int>"),
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape["labels"]),
            left("path", shape["chars"]),
        ),
    )
    rule_cascade = Cascade.of(
        rules.select("key"), pages.select(explode(candidates).alias("key"))
    )
    block_cascade = Cascade.of(rules.where("blocks").select("key"), rules.select("key"))

    def to_sort_key(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            block_cascade.contains(key).alias("blocks"),
            key.alias("rule"),
        )

    return array_max(
        transform(F.filter(candidates, rule_cascade.contains), to_sort_key)
    )
