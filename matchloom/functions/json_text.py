"""Strict JSON parsing.

By default, ``from_json`` tolerates single quotes, trailing text after the closing brace and values of the wrong
type. These helpers treat such input as malformed.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, expr, from_json, lit

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Sentinel keys of the JSON envelope. They are random so that the input cannot spoof them.
_OPENING = uuid.uuid4().hex[:12]
_CLOSING = uuid.uuid4().hex[:12]


def parse_json_column(
    df: DataFrame, input_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``input_col`` with ``schema`` into ``output_col``, which is null unless the input is one complete JSON object."""
    # Wrap the input in an envelope to detect trailing content, which either fails the parse or adds extra members.
    envelope = from_json(
        concat(
            lit(f'{{"members":{{"{_OPENING}":['),
            input_col,
            lit(f'],"{_CLOSING}":null}}}}'),
        ),
        f"members map<string, array<{schema}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    items = f"{output_col}.members['{_OPENING}']"
    is_valid = f"{output_col}.damaged IS NULL AND map_keys({output_col}.members) = array('{_OPENING}', '{_CLOSING}')"
    # The generator blocks predicate pushdown, so downstream filters reuse the parsed value instead of parsing again.
    parsed_df = df.withColumn(output_col, explode(array(envelope)))
    return parsed_df.withColumn(
        output_col,
        expr(f"CASE WHEN {is_valid} AND size({items}) = 1 THEN {items}[0] END"),
    )


def typed_variant_sql(variant: str, target_type: str) -> str:
    """Build SQL that casts a variant to a string or integer type, yielding null if its JSON type does not match."""
    expected_type = "STRING" if target_type == "string" else "BIGINT"
    return f"CASE WHEN schema_of_variant({variant}) = '{expected_type}' THEN try_cast({variant} AS {target_type}) END"
