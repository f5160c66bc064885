"""Remove boilerplate lines shared by many sites, such as footers and cookie notices.

Lines are classified by distinct site count rather than frequency, so a site may repeat its own
lines freely. Sites are counted per line with a HyperLogLog sketch, which has a bounded size and
merges before the shuffle. Only lines with an estimate near the threshold are recounted exactly.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    avg,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from afterbell.execution import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    stage,
)
from afterbell.llm.expressions import WORD_PATTERN, let, row_key, unique_column_name
from afterbell.operators.skew import salted_join

# Licence lines appear on this many sites even in a small corpus. Below this threshold, most shared
# lines come from duplicate documents.
MIN_SITES = 5
SKETCH_LG_K = 12
_STANDARD_ERRORS = 6
_MIRROR_THRESHOLD = 0.5
# Same as the defaults for near-duplicate detection.
_SHINGLE_WORDS, _COPY_SIMILARITY = 5, 0.8
# Decimal sums are order-independent, so borderline cases stay deterministic across task retries.
_RATIO_TYPE = "decimal(8,7)"


def explode_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Explode documents into one row per line, skipping lines without a word.

    Returns the document key ``row``, the zero-based line index ``place``, ``site``, the 128-bit
    ``line`` hash and ``share``, the line's fraction of the document's bytes. Leading and trailing
    ASCII whitespace is trimmed before hashing.
    """
    keyed_docs = docs.select(
        row_key().alias("row"),
        nullif(col(site).cast("string"), lit("")).alias("site"),
        octet_length("text").alias("text_bytes"),
        "text",
    )
    lines = keyed_docs.select(
        "*", posexplode(split("text", "\n")).alias("place", "line")
    )
    return lines.filter(col("line").rlike(WORD_PATTERN)).select(
        "row",
        "place",
        "site",
        unhex(md5(btrim("line", lit(" \t\v\f\r")))).alias("line"),
        (octet_length("line") / col("text_bytes")).cast(_RATIO_TYPE).alias("share"),
    )


def count_sites_per_line(
    lines: DataFrame, min_sites: int = MIN_SITES, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Count the distinct sites of each ``line`` that occurs at least ``min_sites`` times.

    ``lines`` is the output of :func:`explode_line_occurrences`. ``n_sites`` is approximate unless
    ``is_exact``: estimates within six standard errors of ``min_sites`` are recounted exactly.
    ``count`` is the number of occurrences. Null and empty sites are not counted as sites.
    """
    estimates = materialize(
        lines.groupBy("line")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", lg_k)).alias("estimate"),
            count("*").alias("count"),
        )
        .filter(col("count") >= min_sites)
    )
    error_margin = 1 + math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**lg_k)
    )
    is_near_threshold = F.abs(col("estimate") - min_sites) <= error_margin
    exact_counts = (
        _filter_occurrences(lines, estimates, is_near_threshold)
        .groupBy("line")
        .agg(count_distinct("site").alias("exact"))
    )
    return estimates.join(exact_counts, "line", "left").select(
        "line",
        coalesce("exact", "estimate").alias("n_sites"),
        col("exact").isNotNull().alias("is_exact"),
        "count",
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    site: str = "source",
    spare_mirrors: bool = False,
    removed_as: str | None = None,
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping all rows and columns.

    Blank lines are preserved, null text stays null, and text that is entirely boilerplate becomes
    empty. Duplicate rows and rows without a site or an id are cleaned like any other.
    ``removed_as`` names an optional output column for the number of removed lines.

    The lines of an article mirrored on many sites also reach the threshold. With ``spare_mirrors``,
    a line is kept if shared lines make up over half of both its document and the average document
    containing that line. It is also kept in near duplicates of such a mirror. It is removed from
    all other documents, regardless of the number of mirrors.
    """
    lines = stage(explode_line_occurrences(docs, site), "lines")
    site_counts = materialize(count_sites_per_line(lines, min_sites, lg_k))
    boilerplate_lines = _filter_occurrences(
        lines, site_counts, col("n_sites") >= min_sites
    )
    if spare_mirrors:
        boilerplate_lines = _exclude_mirrors(boilerplate_lines, docs)
    boilerplate_lines = materialize(boilerplate_lines.select("row", "place"))

    row_col = unique_column_name(docs, "row")
    indices_col = unique_column_name(docs, "places")
    removals = boilerplate_lines.groupBy(col("row").alias(row_col)).agg(
        collect_set("place").alias(indices_col)
    )
    if boilerplate_lines.count() <= MAX_BROADCAST_ROWS:
        removals = broadcast(removals)
    updates = {"text": coalesce(_drop_lines(col("text"), col(indices_col)), "text")}
    if removed_as is not None:
        updates[removed_as] = coalesce(array_size(indices_col), lit(0)).cast("long")
    return (
        docs.join(removals, row_key() == col(row_col), "left")
        .withColumns(updates)
        .drop(row_col, indices_col)
    )


def _filter_occurrences(
    lines: DataFrame, common_lines: DataFrame, condition: Column
) -> DataFrame:
    matching_lines = common_lines.filter(condition)
    return salted_join(
        lines, matching_lines, ["line"], spread_by=["row", "place"], census=common_lines
    )


def _exclude_mirrors(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    candidates = candidates.select("row", "place", "line", "share").distinct()
    doc_share = F.sum("share").over(Window.partitionBy("row"))
    candidates = materialize(
        candidates.select("row", "place", "line", doc_share.alias("own_share"))
    )
    line_stats = materialize(
        candidates.groupBy("line").agg(
            avg("own_share").alias("usual_share"),
            F.max(struct("own_share", "row"))["row"].alias("mirror"),
            count("*").alias("count"),
        )
    )
    with_stats = materialize(
        salted_join(
            candidates,
            line_stats,
            ["line"],
            spread_by=["row", "place"],
            census=line_stats,
        )
    )
    is_mirrored = col("usual_share") > _MIRROR_THRESHOLD
    outside_mirrors = with_stats.filter(
        is_mirrored & (col("own_share") <= _MIRROR_THRESHOLD)
    )
    near_duplicates = _find_near_duplicates(
        materialize(outside_mirrors.select("row", "mirror").distinct()), docs
    )
    return with_stats.filter(~is_mirrored).unionByName(
        outside_mirrors.join(near_duplicates, "row", "left_anti")
    )


def _find_near_duplicates(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``row`` that is a near duplicate of a ``mirror`` it is paired with.

    Changing one word changes the hash of a whole line, so a near duplicate may share few exact
    lines with its mirror. Removing those lines would hide it from near-duplicate detection.
    """
    texts = docs.select(row_key().alias("row"), "text")
    mirror_counts = pairs.groupBy("mirror").count()
    candidates = texts.join(broadcast_if_small(pairs), "row")
    mirrors = texts.toDF("mirror", "text").join(
        broadcast_if_small(mirror_counts), "mirror", "left_semi"
    )
    shingled_pairs = salted_join(
        candidates.select("row", "mirror", _shingles(col("text")).alias("ours")),
        mirrors.distinct().select("mirror", _shingles(col("text")).alias("theirs")),
        ["mirror"],
        spread_by=["row"],
        census=mirror_counts,
    )
    doc_size = size("ours")
    mirror_size = size("theirs")
    is_similar_size = (
        least(doc_size, mirror_size) / greatest(doc_size, mirror_size)
        >= _COPY_SIMILARITY
    )
    jaccard = let(
        size(array_intersect("ours", "theirs")),
        lambda n: n / (doc_size + mirror_size - n),
    )
    return shingled_pairs.filter(
        is_similar_size & (jaccard >= _COPY_SIMILARITY)
    ).select("row")


def _shingles(text: Column) -> Column:
    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return array_distinct(
        let(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), hash_shingles)
    )


def _drop_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return concat_ws("\n", transform(keep_indices, lambda index: lines[index]))

    return when(drop_indices.isNotNull(), let(split(text, "\n"), join_remaining))
