"""Type-strict predicates and accessors for JSON stored as Spark variants. Paths look like ``$.flags.follow_up``."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys and keep the last value.

    Call this when setting up a job that parses documents, as Spark has no per-call option for it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: str) -> Column:
    """Parse JSON into a variant, or null unless the text is exactly one valid value. See ``allow_duplicate_json_keys``."""
    # The parser stops after the first value and ignores trailing text. Wrapping the input in an array forces it to
    # keep reading, and the sentinel is the second element only if nothing else follows the value.
    sentinel = uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return F.transform(F.array(wrapped), unwrap)[0]


def has_path(document: Column | str, path: str) -> Column:
    """Return true if the path exists, even if its value is JSON null."""
    return F.try_variant_get(document, path, "variant").isNotNull()


def has_value(document: Column | str, path: str, value: Scalar) -> Column:
    """Return true if the path holds ``value`` with the same JSON type: ``true`` matches neither ``"true"`` nor ``1``."""
    actual_json = F.to_json(F.try_variant_get(document, path, "variant"))
    return actual_json.eqNullSafe(F.to_json(F.parse_json(F.lit(json.dumps(value)))))


def has_element(
    document: Column | str, array_path: str, path: str, value: Scalar
) -> Column:
    """Return true if any array element has ``value`` at ``path``. Use ``$`` to match the element itself."""
    elements = F.try_variant_get(document, array_path, "array<variant>")
    return F.exists(
        elements, lambda element: has_value(element, path, value)
    ).eqNullSafe(True)


def get_string(document: Column | str, path: str) -> Column:
    """Return the string at the path, or null for any other JSON type."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_boolean(document: Column | str, path: str) -> Column:
    """Return the boolean at the path, or null for any other JSON type, including ``"true"`` and ``1``."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def get_number(document: Column | str, path: str, data_type: str) -> Column:
    """Return the number at the path as ``data_type``, or null for any other JSON type, including ``"1"`` and ``true``."""
    return F.to_json(F.try_variant_get(document, path, "variant")).try_cast(data_type)
