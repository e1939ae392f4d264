"""Strict JSON object parsing that preserves each field's original text."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNQUOTED_NUMBER_PATTERN = (
    r"NaN|-?Infinity|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}


def parse_object(text: Column | str, fields: Sequence[str]) -> Column:
    """Return a struct of ``fields`` as strings, or null unless ``text`` is one complete JSON object.

    This works around two ``from_json`` behaviours. It reformats numbers (``12345678.0`` becomes
    ``1.2345678E7``), so they are quoted first. It also ignores content after the first value, so
    the text is wrapped in an array whose second element must be a random sentinel.

    The result is a generator expression that yields exactly one row: select it on its own and access
    its fields in a later step. This prevents predicate pushdown from reparsing for each filter.
    """
    field_names_pattern = "|".join(map(re.escape, fields))
    # Match field names last, so they are only checked at the few closing quotes followed by a number.
    numeric_field_pattern = rf'"(?=\s*+:\s*+[-0-9NI])(?<="(?:{field_names_pattern})")\s*+:\s*+({_UNQUOTED_NUMBER_PATTERN})'
    quoted_json = F.regexp_replace(text, numeric_field_pattern, '":"$1"')
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit('{"items":['), quoted_json, F.lit(f',{{"_end":"{sentinel}"}}]}}')
    )
    fields_ddl = ", ".join(f"`{field}` string" for field in (*fields, "_end"))
    parsed = F.from_json(
        wrapped_json, f"items array<struct<{fields_ddl}>>, fault string", _JSON_OPTIONS
    )

    def extract_valid_object(result: Column) -> Column:
        items = result["items"]
        is_complete = (F.size(items) == 2) & (F.get(items, 1)["_end"] == sentinel)
        return F.when(
            result["fault"].isNull() & is_complete, F.get(items, 0).dropFields("_end")
        )

    return F.explode(F.transform(F.array(parsed), extract_valid_object))
