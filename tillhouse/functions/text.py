"""Column expressions for strings and JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using locale-independent Unicode rules."""
    # Plain `lower` is much faster, but it uses the default locale for non-ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    unicode_lower = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    return F.when(is_ascii, F.lower(text)).otherwise(unicode_lower)


def json_string(json_col: ColumnOrName, field: str) -> Column:
    """Extract a top-level string field from a JSON object.

    Returns null if the field is missing or not a string, or if the input isn't valid JSON.
    `get_json_object` would stringify numbers and objects and accept malformed JSON.
    """
    # Spark stops parsing after the first value; wrapping the input makes trailing content a parse error.
    object_json = F.concat(F.lit('{"document":'), json_col, F.lit(',"complete":true}'))
    array_json = F.concat(F.lit("["), json_col, F.lit("]"))
    schema = f"document struct<`{field}`: variant>, complete boolean, malformed string"

    def extract_string_field(parsed: Column) -> Column:
        value = parsed["document"][field]
        is_string = (
            parsed["complete"]
            & parsed["malformed"].isNull()
            & (F.schema_of_variant(value) == "STRING")
        )
        # Trailing content such as `,"x":1` is valid inside the object wrapper, but not inside an array.
        return F.when(
            is_string & (F.json_array_length(array_json) == 1), value.cast("string")
        )

    # Transforming a single-element array parses the JSON once instead of once per reference.
    return F.transform(
        F.array(F.from_json(object_json, schema, _STRICT_JSON)), extract_string_field
    )[0]
