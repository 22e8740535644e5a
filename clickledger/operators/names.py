"""Fuzzy matching of manually entered firm names to the firm master, within an edit distance of two."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import coalesce_zero
from clickledger.operators.frames import explode_records, union_by_name
from clickledger.operators.keyed import first_per_key, semi_join, lookup_join
from clickledger.session import get_shuffle_partitions
from clickledger.sources.scratch import materialize

MAX_DISTANCE = 2

# More segments make signatures more selective, but generate more signatures per name.
_NUM_SEGMENTS = 8

# A signature is a hot key if it generates more than this many candidate pairs per input row.
_PAIRS_PER_SIGNATURE_ROW = 8


def suggest_firms(ledger: DataFrame, firms: DataFrame) -> DataFrame:
    """Suggest the closest master firm for each ledger name without a firm id. Ties yield no suggestion."""
    ledger_names = (
        ledger.where(F.isnull("firm_id") & F.isnotnull("firm_name"))
        .groupBy("firm_name")
        .agg(F.count("*").alias("ledger_rows"))
        .withColumn("text", _normalize_name("firm_name"))
    )
    master_names = (
        firms.where(F.isnotnull("firm_name"))
        .groupBy(_normalize_name("firm_name").alias("entry"))
        .agg(F.count("*").alias("firms"), F.min("firm_id").alias("firm_id"))
    )
    # Most names match exactly and can skip fuzzy matching, since no match can be closer.
    exact_lookup = materialize(
        ledger_names.select("text")
        .distinct()
        .join(master_names, F.col("text") == F.col("entry"), "left")
    )
    matches = union_by_name(
        exact_lookup.where(F.isnotnull("entry")).withColumn("distance", F.lit(0)),
        find_fuzzy_matches(
            exact_lookup.where(F.isnull("entry")).select("text"), master_names
        ),
    )
    by_distance = matches.groupBy("text", "distance").agg(
        F.sum("firms").alias("firms"), F.min("firm_id").alias("firm_id")
    )
    return lookup_join(
        ledger_names, first_per_key(by_distance, ["text"], ["distance"]), ["text"]
    ).select(
        "firm_name",
        "ledger_rows",
        "distance",
        coalesce_zero("firms").alias("closest_firms"),
        F.when(F.col("firms") == 1, F.col("firm_id")).alias("suggested_firm_id"),
    )


def find_fuzzy_matches(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all pairs of a `text` and an `entry` row within two edits, with their Levenshtein `distance`."""
    scored_pairs = generate_candidate_pairs(texts, entries).withColumn(
        "distance", F.levenshtein("text", "entry", MAX_DISTANCE)
    )
    return scored_pairs.where(F.col("distance") >= 0).distinct()


def generate_candidate_pairs(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a superset of the `text` and `entry` pairs within two edits, possibly with duplicates.

    Each entry is split into a fixed number of segments. Two edits affect at most two segments, so for
    some pair of segments the text contains the surrounding prefix, middle and suffix unchanged, with
    the middle possibly shifted. These form the join key, so the number of keys is independent of name
    length. However, names that differ only within two segments would all share a key. Such hot keys
    are extended with every variant formed by deleting up to two characters from the excluded segments.
    """
    offsets = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    alignments = explode_records(
        {
            "size": F.length("text") - first_shift - second_shift,
            "shift": first_shift,
            "growth": first_shift + second_shift,
        }
        for first_shift in offsets
        for second_shift in offsets
        if abs(first_shift) + abs(second_shift) <= MAX_DISTANCE
    )
    sized_entries = entries.withColumns(
        {"size": F.length("entry"), "shift": F.lit(0), "growth": F.lit(0)}
    )
    aligned_texts = semi_join(texts.select("text", alignments), sized_entries, ["size"])
    signature_dfs = _compute_signatures(
        aligned_texts, "text", ["text"]
    ), _compute_signatures(sized_entries, "entry", entries.columns)
    is_hot = F.count("text") * F.count("entry") > _PAIRS_PER_SIGNATURE_ROW * F.count(
        "*"
    )
    signature_flags = (
        union_by_name(*signature_dfs)
        .groupBy("signature")
        .agg(is_hot.alias("is_crowded"))
    )
    hot_signatures = materialize(signature_flags.where("is_crowded"))
    text_signatures, entry_signatures = (
        _refine_signatures(lookup_join(df, hot_signatures, ["signature"]))
        for df in signature_dfs
    )
    # Prevent a broadcast join: Spark estimates size from the input names, not the exploded signatures.
    return text_signatures.join(entry_signatures.hint("merge"), "signature").drop(
        "signature"
    )


def _compute_signatures(
    df: DataFrame, column: str, passthrough_columns: list[str]
) -> DataFrame:
    """Emit a row per segment pair of `column`, with the pair as `left_out` and a hash of the rest as `signature`."""
    segment_pairs = explode_records(
        {"one": i, "other": j} for i, j in combinations(range(_NUM_SEGMENTS), 2)
    )
    first_index = F.col("one")
    second_index = F.col("other")
    shift = F.col("shift")

    def get_offset(segment_index: Column) -> Column:
        return (segment_index * F.col("size") / _NUM_SEGMENTS).cast("int")

    boundaries = (
        get_offset(first_index),
        get_offset(first_index + 1) + shift,
        get_offset(second_index) + shift,
        get_offset(second_index + 1) + F.col("growth"),
    )
    prefix, first_segment, middle, second_segment, suffix = (
        F.substr(column, start + 1, stop - start)
        for start, stop in pairwise([F.lit(0), *boundaries, F.length(column)])
    )
    signature = F.xxhash64(
        "size", first_index, second_index, prefix, middle, suffix
    ).alias("signature")
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), column)
    return repartitioned.select("*", segment_pairs).select(
        *passthrough_columns,
        signature,
        F.concat(first_segment, second_segment).alias("left_out")
    )


def _refine_signatures(signatures: DataFrame) -> DataFrame:
    """Split hot signatures by deletion variant, since strings within two edits match after up to two deletions each."""

    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions,
            lambda pos: F.concat(
                F.substr(text, F.lit(1), pos), F.substr(text, pos + 2)
            ),
        )

    variants = F.array("left_out")
    for _ in range(MAX_DISTANCE):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    exploded = signatures.withColumn(
        "variant", F.explode_outer(F.when(F.col("is_crowded"), variants))
    )
    return exploded.withColumn("signature", F.xxhash64("signature", "variant")).drop(
        "left_out", "is_crowded", "variant"
    )


def _normalize_name(column: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(column)), " +", " ")
