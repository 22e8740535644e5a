"""Corpus-wide removal of exact and near-duplicate lines, keeping the first occurrence.

Implements a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast Similarity Search in Large
Dictionaries", 2007) using only DataFrame functions.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.steps import store_step
from clickledger.operators.keyed import lookup_join
from clickledger.session import get_shuffle_partitions

Unit = Literal["word", "character"]

_DOCUMENT_KEY = ["doc_id", "version"]

# Scripts written without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\x{20000}-\x{3ffff}]"


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, unit: Unit = "word", min_units: int = 5
) -> DataFrame:
    """Remove lines within `max_edits` edits of any earlier line in the corpus (`doc_id`, `text`).

    An edit inserts, deletes or substitutes one `unit`. Lines with fewer than `min_units` units are matched
    exactly to avoid false positives. For comparison, runs of spaces, tabs and carriage returns are collapsed
    to one space and lines are trimmed. Lines are ordered by document id, then line number; the earlier
    match may itself be removed. Blank lines are always retained, and retained lines are not modified.
    In scripts written without spaces, each character counts as a word.

    Returns every row with all its columns, the deduplicated `text`, and the counts `lines_kept` and
    `lines_removed`, which exclude blank lines and overwrite any existing columns with those names.

    Null text stays null, and long lines are not truncated. Null ids sort first. Different texts with the
    same id are ordered by hash; rows with the same id and text are treated as one document and get
    the same result. Empty input returns no rows.
    """
    if not 0 <= max_edits < min_units:
        raise ValueError("max_edits must be at least 0 and less than min_units")
    if unit not in ("word", "character"):
        raise ValueError("unit must be 'word' or 'character'")
    text = F.col("text").cast("string")
    texts = docs.select(
        "doc_id",
        F.xxhash64(text).alias("version"),
        text,
        F.struct(*_passthrough_columns(docs)).alias("others"),
    )
    distinct_lines = store_step(_first_occurrences(texts, unit, max_edits, min_units))
    retained_lines = distinct_lines.select("line", "place")
    if max_edits:
        candidates = store_step(
            _with_units(_filter_candidate_lines(distinct_lines), texts, unit)
        )
        retained_lines = retained_lines.join(
            store_step(_find_near_duplicates(candidates, max_edits)),
            "line",
            "left_anti",
        )
    retained_by_doc = (
        retained_lines.select("place.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("number").alias("kept"))
    )
    deduplicated = _rebuild_documents(
        lookup_join(texts, retained_by_doc, _DOCUMENT_KEY, match_nulls=True)
    )
    count_columns = ["lines_kept", "lines_removed"]
    columns = (
        _quote_identifier(name)
        for name in docs.columns
        if name.lower() not in count_columns
    )
    return deduplicated.select(
        *("text" if name == "`text`" else f"others.{name}" for name in columns),
        *count_columns,
    )


def _first_occurrences(
    texts: DataFrame, unit: Unit, max_edits: int, min_units: int
) -> DataFrame:
    """Deduplicate lines by a 96-bit hash, returning each one's id (`line`), first location (`place`) and `segments`."""
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "content")
    )
    lines = lines.where(~_is_blank(F.col("content")))
    lines = lines.select(
        F.struct(*_DOCUMENT_KEY, "number").alias("place"),
        _normalize_whitespace(F.col("content")).alias("content"),
    )
    lines = lines.withColumn("content", _split_unspaced_scripts(F.col("content"), unit))
    lines = lines.withColumn("size", _count_units(F.col("content"), unit))
    segments = F.when(
        F.col("size") >= min_units,
        _segment_keys(F.col("content"), F.col("size"), unit, max_edits),
    )
    hashed = lines.select(
        F.xxhash64("content").alias("hash"),
        F.hash("content").alias("check"),
        F.struct("place", segments.alias("segments")).alias("copy"),
    )
    distinct_lines = hashed.groupBy("hash", "check").agg(F.min("copy").alias("copy"))
    return distinct_lines.select(
        F.monotonically_increasing_id().alias("line"), "copy.*"
    )


def _segment_keys(
    line: Column, num_units: Column, unit: Unit, max_edits: int
) -> Column:
    """Build blocking keys such that any two lines within `max_edits` edits share at least one.

    If the shorter line is split into `max_edits + 1` segments, at least one appears unchanged in the longer
    line at one of a few offsets (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = num_units - length_diff
        bounds = [
            F.floor(length.cast("long") * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for segment in range(max_edits + 1):
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= max_edits - segment:
                    prefix = (
                        line
                        if segment == max_edits
                        else _prefix(line, bounds[segment + 1] + shift, unit)
                    )
                    content = _suffix(
                        prefix, bounds[segment + 1] - bounds[segment], unit
                    )
                    keys.append(F.xxhash64(length, F.lit(segment), content))
    return F.array(*keys)


def _filter_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Keep only lines with a shared blocking key. Most have none, so their variants would never match."""
    line_keys = distinct_lines.select("line", F.explode("segments").alias("key"))
    shared_keys = line_keys.groupBy("key").count().where("count > 1").select("key")
    candidate_ids = lookup_join(line_keys, shared_keys, ["key"], "left_semi").select(
        "line"
    )
    return distinct_lines.select("line", "place").join(
        candidate_ids, "line", "left_semi"
    )


def _with_units(lines: DataFrame, texts: DataFrame, unit: Unit) -> DataFrame:
    lines_by_doc = lines.groupBy("place.doc_id", "place.version").agg(
        F.collect_list(F.struct("line", "place")).alias("all")
    )
    matched_docs = lookup_join(
        texts.select(*_DOCUMENT_KEY, "text"),
        lines_by_doc,
        _DOCUMENT_KEY,
        "inner",
        match_nulls=True,
    )
    exploded = matched_docs.select("all", F.split("text", "\n").alias("lines")).select(
        "lines", F.inline("all")
    )
    contents = exploded.select(
        "line", "place", F.col("lines")[F.col("place.number")].alias("content")
    ).distinct()
    contents = contents.withColumn("content", _normalize_whitespace(F.col("content")))
    return contents.select(
        "line",
        "place",
        _split_units(_split_unspaced_scripts(F.col("content"), unit), unit).alias(
            "units"
        ),
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line` id of each candidate within `max_edits` edits of an earlier candidate.

    For two lines sharing a variant, the edit count is the variant's number of gaps plus the units removed
    from each line. Each variant therefore keeps only its earliest line per removal count, and each line is
    verified only against its earliest match. This keeps the number of comparisons linear rather than
    quadratic when many lines come from the same template.
    """
    partitioned = candidates.repartitionByRange(
        get_shuffle_partitions(candidates.sparkSession), "place"
    )
    ranked = store_step(
        partitioned.sortWithinPartitions("place").withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    variants = _deletion_variants(ranked, max_edits)
    min_ranks = [
        F.min(F.when(F.col("removed") <= max_removed, F.col("rank")))
        for max_removed in range(max_edits + 1)
    ]
    ranks_by_key = variants.groupBy("key").agg(
        F.array(*min_ranks).alias("earliest"), F.max("rank").alias("latest")
    )
    ranks_by_key = ranks_by_key.where(
        F.col("earliest")[max_edits] < F.col("latest")
    ).drop("latest")
    match_rank = F.col("earliest")[max_edits - F.col("edits")]
    pairs = lookup_join(variants, ranks_by_key, ["key"], "inner").select(
        "rank", match_rank.alias("partner")
    )
    pairs = (
        pairs.where(F.col("partner") < F.col("rank"))
        .groupBy("rank")
        .agg(F.min("partner").alias("partner"))
    )
    match_units = ranked.select(
        F.col("rank").alias("partner"), F.col("units").alias("partner_units")
    )
    pair_units = lookup_join(
        ranked.join(pairs, "rank"), match_units, ["partner"], "inner"
    )
    return pair_units.where(
        within_edit_distance(F.col("units"), F.col("partner_units"), max_edits)
    ).select("line")


def _deletion_variants(ranked: DataFrame, max_edits: int) -> DataFrame:
    """Generate each line's deletion variants with their hash (`key`), `edits` count and `removed` unit count.

    A deleted unit is either replaced by a gap marker, representing a substitution, or removed. The key is the
    XOR of the (unit, position) hashes, so the last deletion needs only a running XOR and never materializes
    the variant. With one edit, the cost is linear in the line length.
    """
    hashes = F.transform("units", lambda unit: F.xxhash64(unit))
    base_variants = ranked.select(
        "rank",
        hashes.alias("units"),
        F.lit(0).alias("edits"),
        F.lit(0).alias("removed"),
    )
    frontier = base_variants
    for _ in range(max_edits - 1):
        frontier = _delete_one_unit(frontier)
        base_variants = base_variants.unionByName(frontier)

    def hash_unit(unit: Column, position: Column) -> Column:
        return F.xxhash64(unit, position)

    def hash_line(shift: int) -> Column:
        unit_hashes = F.transform(
            "units", lambda unit, position: hash_unit(unit, position + shift)
        )
        return F.aggregate(
            unit_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    def build_variant(key: Column, edits: int, removed: int) -> Column:
        counts = (F.col("edits") + edits).alias("edits"), (
            F.col("removed") + removed
        ).alias("removed")
        return F.struct(key.alias("key"), *counts)

    base_columns = ["rank", "whole", "edits", "removed"]
    base_variants = base_variants.withColumns(
        {"whole": hash_line(0), "shifted": hash_line(-1)}
    )
    base_variants = base_variants.repartition(
        get_shuffle_partitions(ranked.sparkSession), "rank", "whole"
    )
    units = base_variants.select(
        *base_columns, "shifted", F.posexplode_outer("units").alias("position", "unit")
    )
    unit, position = F.col("unit"), F.col("position")
    unit_hash = hash_unit(unit, position)
    shifted_hash = hash_unit(unit, position - 1)
    running_window = (
        Window.partitionBy(*base_columns)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    units = units.withColumn(
        "unmoved", F.bit_xor(unit_hash.bitwiseXOR(shifted_hash)).over(running_window)
    )
    gap_key = (
        F.col("whole")
        .bitwiseXOR(unit_hash)
        .bitwiseXOR(hash_unit(_gap_marker(), position))
    )
    removal_key = F.col("shifted").bitwiseXOR(F.col("unmoved")).bitwiseXOR(unit_hash)
    variants = units.select(
        "rank",
        F.inline(
            F.array(build_variant(gap_key, 1, 0), build_variant(removal_key, 1, 1))
        ),
    )
    return variants.unionByName(
        base_variants.select("rank", F.col("whole").alias("key"), "edits", "removed")
    )


def _delete_one_unit(variants: DataFrame) -> DataFrame:
    exploded = variants.select(
        "*", F.posexplode("units").alias("position", "unit")
    ).where(F.col("unit") != _gap_marker())
    exploded = exploded.withColumn("removes", F.explode(F.array(F.lit(0), F.lit(1))))
    left = F.slice("units", 1, F.col("position"))
    right = F.slice("units", F.col("position") + 2, F.size("units"))
    return exploded.select(
        "rank",
        F.concat(
            left, F.array_repeat(_gap_marker(), 1 - F.col("removes")), right
        ).alias("units"),
        (F.col("edits") + 1).alias("edits"),
        (F.col("removed") + F.col("removes")).alias("removed"),
    ).distinct()


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two arrays are within `max_edits` edits by trying each edit at the first mismatch."""
    if max_edits == 0:
        return left == right

    def matches_after_edit(first_mismatch: Column) -> Column:
        def slice_tail(units: Column, skip: int) -> Column:
            return F.slice(
                units, F.greatest(first_mismatch, F.lit(1)) + skip, F.size(units)
            )

        replaced, deleted, inserted = (
            within_edit_distance(
                slice_tail(left, left_skip),
                slice_tail(right, right_skip),
                max_edits - 1,
            )
            for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
        )
        return replaced | deleted | inserted

    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return _bind_once(F.array_position(matches, False).cast("int"), matches_after_edit)


def _bind_once(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Apply `condition` to `value`, evaluating `value` only once even if it is referenced repeatedly."""
    return F.exists(F.array(value), condition)


def _rebuild_documents(texts: DataFrame) -> DataFrame:
    texts = texts.select(
        "others",
        F.split("text", "\n").alias("lines"),
        F.coalesce("kept", F.array()).alias("kept"),
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_is_blank(line), index))
    )
    texts = texts.withColumn("staying", F.sort_array(F.concat("kept", blank_indices)))
    return texts.select(
        "others",
        F.array_join(
            F.transform("staying", lambda index: F.col("lines")[index]), "\n"
        ).alias("text"),
        F.size("kept").alias("lines_kept"),
        F.coalesce(F.size("lines") - F.size("staying"), F.lit(0)).alias(
            "lines_removed"
        ),
    )


def _normalize_whitespace(line: Column) -> Column:
    """Collapse whitespace to single spaces and trim the line. Most lines do not need the regex and skip it."""
    needs_normalization = (
        line.contains("  ") | line.contains("\t") | line.contains("\r")
    )
    return F.trim(
        F.when(needs_normalization, F.regexp_replace(line, r"[ \t\r]+", " ")).otherwise(
            line
        )
    )


def _split_unspaced_scripts(line: Column, unit: Unit) -> Column:
    """Space-separate unspaced-script characters in a normalized line. A single range check skips most lines."""
    if unit != "word":
        return line
    may_need_split = line.rlike(r"[\u0e00-\x{3ffff}]")
    spaced_line = F.replace(
        F.regexp_replace(line, _UNSPACED_SCRIPTS, " $0 "), F.lit("  "), F.lit(" ")
    )
    return F.when(may_need_split, F.trim(spaced_line)).otherwise(line)


def _split_units(line: Column, unit: Unit) -> Column:
    return F.split(line, " " if unit == "word" else "")


def _count_units(line: Column, unit: Unit) -> Column:
    return (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        if unit == "word"
        else F.length(line)
    )


def _prefix(line: Column, length: Column, unit: Unit) -> Column:
    return (
        F.call_function("substring_index", line, F.lit(" "), length)
        if unit == "word"
        else F.left(line, length)
    )


def _suffix(line: Column, length: Column, unit: Unit) -> Column:
    return _prefix(line, -length, unit) if unit == "word" else F.right(line, length)


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) == ""


def _gap_marker() -> Column:
    return F.lit(0).cast("long")


def _passthrough_columns(docs: DataFrame) -> list[str]:
    return [_quote_identifier(name) for name in docs.columns if name != "text"]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
