"""Detect secrets in text, using ownership counts to distinguish live credentials from examples.

A value shared by many owners is assumed to be copied from documentation. A high-entropy value with
only one or two owners is probably real. Values are hashed on extraction, so no plaintext secret is
ever shuffled, stored or returned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from swapflow.functions.columns import ColumnOrName
from swapflow.llm.documents import document_key, let, text, with_results, workspace
from swapflow.operators.lookup import Dimension
from swapflow.storage.scratch import materialize


class SecretPattern(NamedTuple):
    """A secret regex whose value, captured by `group`, must be at least `min_length` characters."""

    name: str
    pattern: str
    group: int
    min_length: int


_ASSIGNMENT_PREFIX = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
)

# Matches of these patterns are always reported.
BASE_PATTERNS = [
    SecretPattern("assign", _ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Matches any long key-like string containing a digit. Reported only if classified as live.
OPAQUE_PATTERN = SecretPattern(
    "opaque", r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{20,}", 0, 20
)
SECRET_PATTERNS = [*BASE_PATTERNS, OPAQUE_PATTERN]

# Common placeholders used instead of a real secret.
PLACEHOLDER_REGEX = (
    r"(?i)example|sample|dummy|changeme|placeholder|password|your[_-]|xxxx|12345678"
)
MIN_BITS_PER_CHARACTER = 2.5


def with_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    owner_threshold: int = 3,
    repository_threshold: int = 10,
) -> DataFrame:
    """Add `secrets`, the findings in each text, sorted by `start` and then `SECRET_PATTERNS` order.

    Each finding has a `kind`, the `start` and exclusive `end` of the match in code points, and
    `value_start`, the offset of the secret value. It also has `n_repositories` and `n_owners`,
    counted for that value across all of `docs`, and a `verdict`:

    - `copied` if the value has at least `owner_threshold` owners, or has multiple owners and
      appears in at least `repository_threshold` repositories;
    - otherwise `placeholder` if it does not look random;
    - otherwise `live`.

    Matches of one pattern are leftmost and non-overlapping; matches of different base patterns may
    overlap. An opaque match is included only if it is live and overlaps no base finding. Null texts
    and texts without findings get an empty array. A null owner or repository counts as one distinct
    value, and repositories are scoped by owner. Duplicate rows each receive the findings but do not
    affect the counts. Other columns are preserved, an existing `secrets` column is overwritten, and
    empty input produces empty output.
    """
    ownership_keys = [
        xxhash64(owner).alias("owner"),
        xxhash64(owner, repository).alias("repository"),
    ]
    match_array = concat(
        *[_extract_matches(rank, kind) for rank, kind in enumerate(SECRET_PATTERNS)]
    )
    with workspace(docs.sparkSession) as run_in_outer_scope:
        matches = materialize(
            docs.select(document_key(), *ownership_keys, inline(match_array))
        )
        ownership = Dimension(_ownership_counts(matches.where("long_enough")), "digest")
        spans = ownership.attach_to(
            _with_offsets(matches.drop("owner", "repository").distinct())
        )

        is_widespread = (col("n_owners") > 1) & (
            col("n_repositories") >= repository_threshold
        )
        verdict = (
            when((col("n_owners") >= owner_threshold) | is_widespread, "copied")
            .when(col("looks_random"), "live")
            .otherwise("placeholder")
        )
        scanned = run_in_outer_scope(
            with_results,
            docs,
            _aggregate_findings(spans.withColumn("verdict", verdict)),
        )
    return scanned.withColumn("secrets", coalesce("secrets", array()))


def _extract_matches(rank: int, kind: SecretPattern) -> Column:
    """Extract all matches of one pattern.

    `advance` is the distance from the end of the previous match to the end of the current one.
    """

    def describe_match(match: Column, index: Column) -> Column:
        value = match["value"]
        return struct(
            lit(rank).alias("rank"),
            index.alias("index"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("length"),
            length(value).alias("value_length"),
            (length(value) >= kind.min_length).alias("long_enough"),
            unhex(sha2(value, 256)).alias("digest"),
            _has_high_entropy(value, kind).alias("looks_random"),
        )

    def build_match_array(full_matches: Column) -> Column:
        parts = arrays_zip(
            full_matches,
            regexp_extract_all(text(), lit(kind.pattern), kind.group),
            F.slice(split(text(), kind.pattern), 1, size(full_matches)),
        ).cast("array<struct<whole: string, value: string, gap: string>>")
        return when(size(full_matches) > 0, transform(parts, describe_match)).otherwise(
            array()
        )

    return let(regexp_extract_all(text(), lit(kind.pattern), 0), build_match_array)


def _has_high_entropy(value: Column, kind: SecretPattern) -> Column:
    def add_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy)
    looks_random = ~value.rlike(PLACEHOLDER_REGEX) & (entropy >= MIN_BITS_PER_CHARACTER)
    return (
        looks_random & value.rlike("[a-z]") & value.rlike("[A-Z]")
        if kind is OPAQUE_PATTERN
        else looks_random
    )


def _ownership_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("digest").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Add offsets from a running sum of `advance`, then drop matches whose value is too short.

    Assumes that every pattern ends with its value.
    """
    end = F.sum("advance").over(Window.partitionBy("doc", "rank").orderBy("index"))
    starts = {"start": end - col("length"), "value_start": end - col("value_length")}
    return matches.withColumns({"end": end, **starts}).where("long_enough")


def _aggregate_findings(spans: DataFrame) -> DataFrame:
    is_base = col("rank") < len(BASE_PATTERNS)
    doc_window = Window.partitionBy("doc")
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    kind = lit([kind.name for kind in SECRET_PATTERNS])[col("rank")].alias("kind")
    offsets = ["start", "end", "value_start"]
    finding = struct(kind, *offsets, "n_repositories", "n_owners", "verdict")
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    return (
        spans.withColumn("touched", overlaps_base)
        .where(is_base | ((col("verdict") == "live") & ~col("touched")))
        .groupBy("doc")
        .agg(sorted_findings["finding"].alias("secrets"))
    )
