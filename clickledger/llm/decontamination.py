"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

This module uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.steps import store_step
from clickledger.operators.keyed import semi_join, lookup_join

# Units of length, mass, volume, time, speed, temperature, energy, data, proportion and money.
UNITS = """
    mm cm km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters
    metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yd yard yards mile miles
    mg kg milligram milligrams gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml milliliter milliliters millilitre millilitres liter liters litre litres cup cups pint pints quart quarts gallon
    gallons ms sec second seconds min minute minutes hr hrs hour hours day days week weeks month months year years
    mph kph knot knots degree degrees celsius fahrenheit kelvin ° joule joules calorie calories watt watts kw kwh volt
    volts byte bytes kb mb gb tb percent % cent cents dollar dollars euro euros yen rupee rupees usd eur gbp $ € £ ¥ ₹
""".split()

# Words that are capitalised at the start of a sentence or question and should not be treated as names.
SENTENCE_OPENERS = """
    the an this that these those each every all some any no both there it its he she they we you his her their our my
    your if when while after before then now so but and or because since as at by for from in of on to with
    how what which who whom whose why where is are was were do does did has have had can could would should
    find calculate compute determine solve suppose assume given let write explain choose
""".split()

_TOKEN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++){0,6}+|[%°\p{Sc}]"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
    min_consistency: float = 0.75,
    min_item_tokens: int = 4,
    filter_rows: int = 1 << 22,
) -> DataFrame:
    """Find the benchmark items (`item_id`, `text`) contained in each document (`doc_id`, `text`).

    Both inputs are normalised to templates: words are lowercased, punctuation is removed, and numbers,
    capitalised names and units become typed slots. They are joined on hashes of sliding windows of `window`
    tokens. A window that is mostly slots is too generic, so its values must also match. Items shorter than a
    window must match in full, and those under `min_item_tokens` tokens are skipped as indistinguishable from
    ordinary text. Both inputs are also templated with names as plain words, so copies match in any casing.

    Matches with the same offset between item and document form a passage. Its consistency is 1 if the item's
    slot values map one-to-one to the document's, as in a consistent substitution, and drops with each value
    that has multiple mappings. Passages below `min_consistency` are discarded. A document contains an item if
    the remaining passages cover at least `min_tokens` of its tokens, or at least the fraction `min_coverage`.

    Returns `doc_id`, `item_id`, `matched_tokens`, `coverage` and `reparameterised` (any slot value differs).
    A Bloom filter of at most `filter_rows` 64-bit words is broadcast regardless of benchmark size, and only
    windows that pass it are shuffled. Its size never affects the result. Documents with identical matching
    windows are deduplicated before the join, so a phrase common to both sides does not cause a join explosion.

    Null and empty texts match nothing, and long texts are not truncated. Rows sharing an id, including null,
    count as one document or item, so duplicate rows have no effect. Other columns are ignored. If either input
    is empty, the result is empty.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError("min_item_tokens must be from 1 to window")
    item_windows = store_step(_build_item_windows(benchmark, window, min_item_tokens))
    widths = F.lit(
        sorted(item_windows.agg(F.collect_set(F.size("slots"))).first()[0]) or [window]
    )
    doc_windows = _apply_bloom_filter(
        _build_document_windows(docs, widths), item_windows, filter_rows
    )

    doc_windows = doc_windows.select(
        "doc_id", "start", F.col("slots").alias("found"), _join_key().alias("key")
    )
    item_windows = item_windows.select(
        "item_id",
        "length",
        F.col("start").alias("item_start"),
        "slots",
        _join_key().alias("key"),
    )
    hits = store_step(
        _build_match_profiles(semi_join(doc_windows, item_windows, ["key"]))
    )
    passages = _passages(
        lookup_join(hits.drop("doc_id").distinct(), item_windows, ["key"], "inner")
    )
    covered_tokens = passages.where(F.col("consistency") >= min_consistency).withColumn(
        "token", F.explode("tokens")
    )
    matches = covered_tokens.groupBy("profile", "item_id").agg(
        F.size(F.collect_set("token")).alias("matched_tokens"),
        (F.size(F.collect_set("token")) / F.max("length")).alias("coverage"),
        F.bool_or("changed").alias("reparameterised"),
    )
    confirmed_matches = matches.where(
        (F.col("matched_tokens") >= min_tokens) | (F.col("coverage") >= min_coverage)
    )
    return lookup_join(
        hits.select("doc_id", "profile").distinct(),
        confirmed_matches,
        ["profile"],
        "inner",
    ).drop("profile")


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Summarise the results of `find_contamination` as one row per input row.

    Returns `doc_id`, `contaminated`, the sorted `item_ids`, the highest `coverage` and `reparameterised`.
    """
    matches = find_contamination(docs, benchmark, **settings).groupBy("doc_id")
    summary = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return lookup_join(
        docs.select("doc_id"), summary, ["doc_id"], match_nulls=True
    ).select(
        "doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def _build_item_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """Build item windows with and without name detection, so all-lowercase and all-uppercase copies match."""
    variants = benchmark.select(
        "item_id", "text", F.explode(F.array(F.lit(True), F.lit(False))).alias("names")
    )
    templates = _build_templates(variants, "item_id", F.col("names")).withColumn(
        "length", F.size("tokens")
    )
    windows = _sliding_windows(
        templates.withColumn("width", F.least("length", F.lit(window))),
        "item_id",
        "length",
    )
    return windows.where(F.col("length") >= min_item_tokens).distinct()


def _build_document_windows(docs: DataFrame, widths: Column) -> DataFrame:
    """Build all document windows, plus a variant with names as plain words for each window containing a name."""
    variants = F.array_distinct(
        F.array(F.lit(False), F.array_contains("shapes", _NAME))
    )
    templates = _build_templates(docs, "doc_id", F.lit(True)).withColumn(
        "is_plain", F.explode(variants)
    )
    is_plain = F.col("is_plain")
    width = F.col("width")

    def get_covering_starts(position: Column) -> Column:
        first = F.greatest(position - width + 1, F.lit(1))
        last = F.least(position, F.size("tokens") - width + 1)
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())

    name_positions = F.array_compact(
        F.transform("shapes", lambda shape, index: F.when(shape == _NAME, index + 1))
    )
    plain_shapes = F.zip_with(
        "tokens",
        "shapes",
        lambda token, shape: F.when(shape == _NAME, F.lower(token)).otherwise(shape),
    )
    variant_columns = {
        "starts": F.when(
            is_plain,
            F.array_distinct(
                F.flatten(F.transform(name_positions, get_covering_starts))
            ),
        ),
        "shapes": F.when(is_plain, plain_shapes).otherwise(F.col("shapes")),
    }
    return _sliding_windows(
        templates.withColumn("width", F.explode(widths)).withColumns(variant_columns),
        "doc_id",
        only="starts",
    )


def _build_templates(texts: DataFrame, key: str, detect_names: Column) -> DataFrame:
    """Split each text into raw `tokens` and their `shapes` (the lowercased word or the slot type)."""

    def get_shape(token: Column, word: Column) -> Column:
        is_name = (
            detect_names
            & (token != word)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
            & ~word.isin(SENTENCE_OPENERS)
        )
        # Most tokens sort between "a" and "{", so the range check short-circuits the regex.
        is_number = ~word.between("a", "{") & word.rlike(r"^\p{N}")
        return (
            F.when(word.isin(UNITS), _UNIT)
            .when(is_number, _NUMBER)
            .when(is_name, _NAME)
            .otherwise(word)
        )

    tokens = F.regexp_extract_all(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(_TOKEN), 0
    )
    tokenized = texts.select(key, detect_names.alias("names"), tokens.alias("tokens"))
    words = F.transform("tokens", lambda token: F.lower(token))
    return tokenized.select(
        key, "tokens", F.zip_with("tokens", words, get_shape).alias("shapes")
    )


def _sliding_windows(
    templates: DataFrame, *passthrough_cols: str, only: str | None = None
) -> DataFrame:
    """Return each window of `width` tokens with its `start`, `template` hash and `slots` (tokens and shapes).

    `only` optionally names a column of start positions to emit. Rows where it is null emit every window.
    """
    last_start = F.size("tokens") - F.col("width") + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start))
    windows = templates.withColumn(
        "start", F.explode(F.coalesce(only, starts) if only else starts)
    )
    tokens, shapes = (
        F.slice(name, F.col("start"), F.col("width")) for name in ("tokens", "shapes")
    )
    slots = F.arrays_zip(tokens.alias("token"), shapes.alias("shape"))
    return windows.select(
        *passthrough_cols,
        "start",
        F.xxhash64(shapes).alias("template"),
        slots.alias("slots"),
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, item_windows: DataFrame, filter_rows: int
) -> DataFrame:
    word_index = F.pmod(F.shiftright("template", 6), F.lit(filter_rows))
    mask = F.expr("shiftleft(1L, int(template & 63))")
    bloom = item_windows.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    return doc_windows.join(
        F.broadcast(bloom),
        (word_index == F.col("word")) & (mask.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _join_key() -> Column:
    """Hash the template, including the slot values if less than a third of the window is plain words."""
    values = F.transform(
        F.filter("slots", lambda slot: _is_slot(slot.shape)),
        lambda slot: F.lower(slot.token),
    )
    return F.xxhash64(
        "template", F.when(3 * F.size(values) > 2 * F.size("slots"), values)
    )


def _build_match_profiles(hits: DataFrame) -> DataFrame:
    """Make starts relative to each document's first match and add `profile`, a 128-bit hash of all its matches.

    Documents with the same `profile` match the same items in the same way, regardless of surrounding text.
    """
    by_document = Window.partitionBy("doc_id")
    relative_hits = hits.withColumn(
        "start", F.col("start") - F.min("start").over(by_document)
    ).distinct()
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "start", "key", "found")).over(by_document)
        for seed in range(2)
    )
    return relative_hits.withColumn("profile", F.array(*hashes))


def _passages(matches: DataFrame) -> DataFrame:
    """Return the matched item `tokens`, `consistency` and `changed` for each alignment of an item with a profile."""
    aligned = matches.select(
        "profile",
        "item_id",
        "length",
        "item_start",
        (F.col("start") - F.col("item_start")).alias("distance"),
        F.posexplode(F.arrays_zip("slots", "found")).alias("step", "pair"),
    )
    values = F.lower("pair.slots.token").alias("original"), F.lower(
        "pair.found.token"
    ).alias("found")
    passages = aligned.groupBy("profile", "item_id", "length", "distance").agg(
        F.collect_set(F.col("item_start") + F.col("step")).alias("tokens"),
        F.collect_set(
            F.when(_is_slot(F.col("pair.slots.shape")), F.struct(*values))
        ).alias("pairs"),
    )
    min_distinct_values = F.least(
        *(F.size(F.array_distinct(f"pairs.{side}")) for side in ("original", "found"))
    )
    consistency = F.coalesce(
        F.try_divide(min_distinct_values, F.size("pairs")), F.lit(1.0)
    )
    changed = F.col("pairs.original") != F.col("pairs.found")
    return passages.withColumns({"consistency": consistency, "changed": changed})


def _is_slot(shape: Column) -> Column:
    return shape.isin(_NUMBER, _NAME, _UNIT)
