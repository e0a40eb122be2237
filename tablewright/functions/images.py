"""Row images: entire rows serialised as JSON objects, as stored in the audit log."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from tablewright.functions.columns import named

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {"allowSingleQuotes": "false"}
_SENTINEL = f"end_{uuid.uuid4().hex}"


def to_row_image(row: Column | str) -> Column:
    """Serialise a struct as compact JSON in field order, including nulls. A null row stays null."""
    return F.to_json(named(row), _WRITE_OPTIONS)


def parse_row_image(image: Column | str, schema: StructType) -> Column:
    """Parse a row image into a struct, or return null unless it is exactly one JSON object.

    Whitespace and field order do not matter. With a struct schema, ``from_json`` ignores trailing
    text and turns malformed JSON into a row of nulls, so the image is parsed as the first element
    of a two-element array. The second element has a randomly named sentinel field that cannot
    appear in an image, and is reached only if the first is complete and has no trailing text.
    """
    json_array = F.concat(F.lit("["), named(image), F.lit(f',{{"{_SENTINEL}":true}}]'))
    schema_with_sentinel = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    parsed = F.from_json(json_array, ArrayType(schema_with_sentinel), _READ_OPTIONS)
    validated = F.filter(F.array(parsed), lambda values: F.get(values, 1)[_SENTINEL])
    return F.get(
        F.transform(validated, lambda values: values[0].dropFields(_SENTINEL)), 0
    )
