"""Search the JSON extracted from lake documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.documents import (
    has_element,
    has_path,
    has_value,
    parse_document,
)

SearchPredicate = Callable[[Column], Column]

# Care management search predicates: lab results, a follow-up flag, and any abnormal result.
CARE_SEARCHES: Mapping[str, SearchPredicate] = {
    "has_results": lambda document: has_path(document, "$.results"),
    "follow_up": lambda document: has_value(document, "$.flags.follow_up", True),
    "abnormal_result": lambda document: has_element(
        document, "$.results", "$.abnormal", True
    ),
}


def search_documents(
    assets: DataFrame, searches: Mapping[str, SearchPredicate] = CARE_SEARCHES
) -> DataFrame:
    """Return one row per asset and matching search. Each document is parsed once; malformed JSON never matches."""
    parsed = assets.filter("parsed_data IS NOT NULL").withColumn(
        "document", parse_document("parsed_data")
    )
    matches = F.array_compact(
        F.array(
            *[
                F.when(search(F.col("document")), name)
                for name, search in searches.items()
            ]
        )
    )
    return parsed.select(
        "asset_id",
        F.explode(matches).alias("search_name"),
        "asset_class",
        "storage_uri",
    )
