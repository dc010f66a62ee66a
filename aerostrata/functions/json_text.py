"""Strict parsing of JSON stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_string_field(text: Column, field_name: str) -> Column:
    """Extract ``field_name`` if the text is exactly one valid JSON object and the field is a string, else null.

    Spark's JSON readers stop at the end of the first value and ignore trailing content. The text is therefore
    embedded twice in a wrapper document, as an array element and as a field value, followed by a sentinel field:
    only a single complete value is valid in both positions.
    """
    document = F.concat(
        F.lit('{"element":['), text, F.lit('],"value":'), text, F.lit(',"whole":true}')
    )
    parsed = F.from_json(
        document,
        f"value struct<`{field_name}`: variant>, whole boolean",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_string(result: Column) -> Column:
        field = result["value"][field_name]
        return F.when(
            result["whole"] & (F.schema_of_variant(field) == "STRING"),
            field.cast("string"),
        )

    # Wrap the document in a one-element array so it is parsed once rather than once per reference.
    return F.transform(F.array(parsed), extract_if_string)[0]
