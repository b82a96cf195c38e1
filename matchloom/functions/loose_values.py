"""Strict casts from loosely typed values to declared column types.

Spark's casts are too lenient for ingestion: they truncate 2.5 to 2, accept "2025" as a date and overflow 1e300
to an infinite float. These casts return null for anything that is not clearly a valid value of the target type.
"""

from matchloom.functions.times import utc_timestamp_sql

_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")

# Accepted string formats.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_REAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_ISO_DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"^{_ISO_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = (
    rf"^{_ISO_DATE_FRAGMENT}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?\z"
)

# Matches the JSON parser's output when it reads a non-string value as a string.
_MAYBE_NON_STRING_PATTERN = r'^([\[{]|(true|false|-?[0-9][0-9.E-]*|"-?Infinity")\z)'

# Matches a JSON string, or a number outside any string.
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def cast_value_sql(target_type: str, value: str, source_type: str) -> str:
    """Build SQL that casts ``value`` from Spark type ``source_type`` to ``target_type``, yielding null on failure."""
    is_string = source_type == "string"
    is_numeric = source_type.partition("(")[0] in _NUMBER_TYPES
    cast = f"try_cast({value} AS {target_type})"
    match target_type:
        case "smallint" | "int" | "bigint" if is_numeric:
            return f"try_cast(round({value}) AS {target_type})"
        case "smallint" | "int" | "bigint" if is_string:
            return f"CASE WHEN {value} RLIKE r'{_INTEGER_PATTERN}' THEN {cast} END"
        case "float" | "double" if is_numeric or is_string:
            has_valid_format = (
                f"{value} RLIKE r'{_REAL_PATTERN}'" if is_string else "true"
            )
            return f"CASE WHEN {has_valid_format} AND abs({cast}) < double('inf') THEN {cast} END"
        case "date" | "timestamp_ntz" if is_string:
            return f"CASE WHEN {value} RLIKE r'{_DATE_PATTERN if target_type == 'date' else _TIMESTAMP_PATTERN}' THEN {cast} END"
        case "timestamp_ntz" if source_type == "timestamp":
            return utc_timestamp_sql(value)
        case "timestamp_ntz" if source_type == "date":
            return cast
        case "string" if is_numeric or source_type in ("date", "timestamp_ntz"):
            return cast
    return value if source_type == target_type else f"CAST(NULL AS {target_type})"


def cast_json_field_sql(
    target_type: str, parsed_value: str, field_name: str, raw_json: str
) -> str:
    """Build SQL that casts a JSON field to ``target_type`` and yields its canonical string form, or null on failure.

    ``parsed_value`` (the field parsed as a string), ``field_name`` and ``raw_json`` are all SQL expressions.
    Parsing loses whether a value was quoted and how a number was formatted (15.10 is not patch 15.1). In the
    few cases where that matters, the raw JSON is reparsed with each number tagged as "15.10|" and each string as
    "|text". The part before the pipe is then the original unquoted literal, or empty for a string.
    """
    tagged_json = (
        f"""regexp_replace({raw_json}, r'{_STRING_OR_NUMBER_PATTERN}', '"$2|$1"')"""
    )
    literal = f"substring_index(from_json({tagged_json}, 'map<string, string>')['|' || {field_name}], '|', 1)"
    match target_type:
        case "smallint" | "int" | "bigint":
            value = f"""CASE
                WHEN {parsed_value} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({parsed_value} AS {target_type})
                ELSE try_cast(try_cast({literal} AS decimal(38, 0)) AS {target_type})
            END"""
        case "string":
            value = f"""CASE
                WHEN NOT {parsed_value} RLIKE r'{_MAYBE_NON_STRING_PATTERN}' OR {literal} = '' THEN {parsed_value}
                WHEN {literal} RLIKE '^-?[0-9]' THEN {literal}
            END"""
        case "float" | "double" | "date" | "timestamp_ntz":
            value = cast_value_sql(target_type, parsed_value, "string")
        case _:
            raise ValueError(f"no conversion to {target_type}")
    return f"CAST({value} AS string)"
