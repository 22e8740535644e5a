"""Extract identifiers from URLs and JSON payloads, and derive the acquisition channel from them."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.parsing import null_if_empty

PAID_CHANNELS = ("google", "meta", "bing")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def channel() -> Column:
    """Derive the acquisition channel from the ad click ID, falling back to `utm_source`."""
    return (
        F.when(F.isnotnull("gclid"), "google")
        .when(F.isnotnull("fbclid"), "meta")
        .otherwise(F.lower("utm_source"))
    )


def extract_query_string(url: Column | str) -> Column:
    """Extract the query string between a URL's first `?` and its fragment. Works on malformed URLs too."""
    return F.regexp_extract(url, r"\A[^#?]*\?([^#]*)", 1)


def extract_raw_parameter(query: Column | str, name: str) -> Column:
    """Extract the first value of a query parameter without decoding it, or null if it is missing or empty."""
    return null_if_empty(
        F.regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)
    )


def decode_parameter(value: Column) -> Column:
    """Decode a form-encoded value once. Values with a malformed percent escape are returned unchanged."""
    # Java replaces an encoded surrogate with a single U+FFFD; the Unicode standard uses one per byte.
    normalized = F.regexp_replace(value, "(?i)%ED(?=%[AB])", "%FF")
    return F.when(value.rlike("%(?![0-9A-Fa-f]{2})"), value).otherwise(
        F.try_url_decode(normalized)
    )


def parse_json_fields(body: Column, *field_names: str) -> Column:
    """Parse the given fields into a struct of variants. Return null unless `body` is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the body is
    wrapped in an array and followed by a sentinel, which is the second element only if there is no such content.
    """
    sentinel = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit('{"items":['),
        body,
        F.lit(',{"_end":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    schema = f"items array<struct<{fields_ddl}, _end: variant>>, unreadable string"

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["unreadable"].isNull() & (
            F.get(items, 1)["_end"].try_cast("bigint") == sentinel
        )
        return F.when(is_valid, F.get(items, 0))

    # Bind the parse result to a lambda variable so that it is evaluated only once per row.
    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON)), unwrap_if_valid
    )[0]


def get_json_string(field: Column) -> Column:
    """Return the value of a `parse_json_fields` field if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
