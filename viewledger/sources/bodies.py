"""Parsing of JSON message bodies with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.columns import with_columns_once
from viewledger.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_bodies(
    messages: DataFrame,
    array_field: str,
    element_type: str,
    other_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``body`` into a ``payload`` struct containing an array of ``element_type`` and any ``other_fields``.

    The array is null unless the body is a single, complete JSON object that contains it. A body that matches the
    schema is parsed once. Valid JSON with a schema mismatch is reparsed element by element, so that an invalid
    element becomes null without affecting the others.
    """
    # Spark ignores content after the first JSON value. To reject incomplete bodies and trailing content, wrap the
    # body in an array between two sentinels. They hold the body's hash, so the body cannot forge them.
    body_hash = F.xxhash64("body")
    sentinel = F.concat(F.lit('{"seal":'), body_hash, F.lit("}"))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        F.col("body"),
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def parse_wrapped(element_ddl: str) -> Column:
        fields = to_ddl(
            {
                array_field: f"array<{element_ddl}>",
                **(other_fields or {}),
                "seal": "string",
            }
        )
        return F.from_json(
            wrapped,
            f"values array<struct<{fields}>>, misfit string",
            _STRICT_JSON_OPTIONS,
        )

    def parse_elements(value: Column) -> Column:
        elements = F.transform(
            value[array_field],
            lambda text: F.from_json(text, element_type, _STRICT_JSON_OPTIONS),
        )
        return value.withField(array_field, elements)

    def unwrap_body(values: Column) -> Column:
        sentinel_hashes = F.array(F.get(values, 0)["seal"], F.get(values, 2)["seal"])
        is_valid = (F.size(values) == 3) & (
            sentinel_hashes == F.array_repeat(body_hash.cast("string"), 2)
        )
        return F.when(is_valid, F.get(values, 1).dropFields("seal"))

    fallback_payload = F.transform(
        F.array(parse_wrapped("string")["values"]),
        lambda values: parse_elements(unwrap_body(values)),
    )[0]
    payload = F.when(
        F.col("_parsed.misfit").isNull(), unwrap_body(F.col("_parsed.values"))
    ).when(F.try_parse_json(wrapped).isNotNull(), fallback_payload)
    parsed = with_columns_once(messages, {"_parsed": parse_wrapped(element_type)})
    return parsed.withColumn("payload", payload).drop("_parsed")
