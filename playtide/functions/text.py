"""Strict CSV and JSON handling."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName, as_column

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_OUTPUT = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def split_csv_line(line: ColumnOrName, sep: str = ",") -> Column:
    """Split a CSV line into fields and strip enclosing quotes, returning null if the quoting is malformed.

    `from_csv` repairs stray quotes and pads short lines, which would hide corrupt records. Unquoted lines use a
    plain split. Possessive quantifiers avoid backtracking and stack overflows on very long lines.
    """
    line = as_column(line)
    escaped_sep = re.escape(sep)
    quoted = r'(?:[^"]++|"")*+'
    unquoted = rf'[^"{escaped_sep}]*+'
    terminated = F.concat(line, F.lit(sep))
    is_well_formed = terminated.rlike(
        rf'^(?:(?:"{quoted}"|{unquoted}){escaped_sep})++\z'
    )
    fields = F.regexp_extract_all(
        terminated, F.lit(f'"?+((?<="){quoted}|{unquoted})"?{escaped_sep}')
    )
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        is_well_formed, fields
    )


def decode_csv_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_csv_line`, returning null if the field is empty."""
    return F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))


def parse_json_object(text: ColumnOrName, *fields: str) -> Column:
    """Parse exactly one complete JSON object into a struct of `fields` (e.g. `"name string"`), or return null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with a sentinel holding the text's hash. The sentinel is the second element only after a single complete value.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{', '.join([*fields, '_seal string'])}>>", _STRICT_JSON
    )
    # Bind the array to a lambda argument so it is parsed once despite being referenced twice.
    return F.transform(
        F.array(parsed),
        lambda items: F.when(F.get(items, 1)["_seal"] == sentinel, F.get(items, 0)),
    )[0]


def to_json_document(*columns: ColumnOrName) -> Column:
    """Serialize columns as a single-line JSON object, omitting nulls and formatting timestamps as ISO-8601 UTC."""
    return F.to_json(F.struct(*columns), JSON_OUTPUT)
