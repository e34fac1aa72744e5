"""Strict JSON parsing with an explicit schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit, xxhash64

from martwright.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``, such as ``'a: string'``; null unless the whole text is valid.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content. To detect both, the
    text is wrapped in an array followed by a sentinel, which must parse as the second element. The sentinel is a hash
    of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"values":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )
    parsed = from_json(
        wrapped,
        f"values array<struct<{fields}, _seal: bigint>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        return result["corrupt"].isNull() & (
            get(result["values"], 1)["_seal"] == sentinel
        )

    # Filtering a one-element array binds the parse result to a lambda variable, so the text is parsed only once.
    return get(F.filter(array(parsed), is_valid), 0)["values"][0]


def json_field(text: ColumnOrName, name: str) -> Column:
    """Extract one field of a JSON object as a string; return null if it is missing or the JSON is invalid."""
    return parse_object(text, f"`{name}`: string")[name]
