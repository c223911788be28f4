"""Column expressions for hashing file content and splitting it into lines and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field, quoted or unquoted. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def checksum(content: str) -> Column:
    """Return the SHA-256 of the bytes as lowercase hex."""
    return F.sha2(content, 256)


def data_row_count(content: str) -> Column:
    """Count line feeds minus one for the header, floored at 0. A final line without a line feed is not counted."""
    newline_count = f"octet_length({content}) - octet_length(replace(CAST({content} AS STRING), '\\n', ''))"
    return F.expr(
        f"CASE WHEN {content} IS NOT NULL THEN CAST(greatest({newline_count} - 1, 0) AS BIGINT) END"
    )


def split_lines(content: str) -> Column:
    """Split UTF-8 bytes into non-empty lines, stripping the byte-order mark and LF or CRLF line endings."""
    text = F.expr(
        f"make_valid_utf8(CAST(substr({content}, IF(startswith({content}, X'EFBBBF'), 4, 1)) AS STRING))"
    )
    return F.array_remove(F.split(text, r"\r?\n"), "")


def parse_csv_line(line: str) -> Column:
    """Parse a CSV line into unquoted fields. ``from_csv`` is unsuitable because it needs the field count up front."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(
        F.col(line).contains('"'), F.transform(raw_fields, unquote)
    ).otherwise(F.split(line, ","))
