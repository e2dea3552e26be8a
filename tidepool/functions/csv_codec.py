"""CSV message decoding and encoding as Spark expressions.

Decoding binds fields by position with ``from_csv``: a field starting with a
double quote runs to the closing quote, a doubled quote inside stands for one
quote and commas inside are text.  Text keeps its spaces and case, an empty
field is NULL, missing trailing fields are NULL and extra fields are ignored.
Typed fields are read as text first and converted with the same rules as JSON.

Encoding quotes a text field exactly when it needs it (comma, quote, line
break, leading or trailing white space, or empty text), so decoding the
encoded line returns the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.layout import Field, convert_text, render_text

# Reader options that keep fields verbatim; quote and escape are both '"'.
CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


# Readers take both an empty field and a quoted empty one for the text that stands
# for NULL, unless that is a text which no field has.
EMPTY_TEXT_OPTIONS = {"emptyValue": "", "nullValue": "\x00NULL\x00"}


def csv_fields(value: Column, names: Sequence[str], empty_text: bool = False) -> Column:
    """A struct of the first ``len(names)`` CSV fields of ``value`` as text.

    With ``empty_text`` a quoted empty field is empty text instead of NULL.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(value, schema, CSV_READ_OPTIONS | EMPTY_TEXT_OPTIONS if empty_text else CSV_READ_OPTIONS)


def is_comment(value: Column) -> Column:
    """True when the message's very first character is ``#``."""
    return F.coalesce(F.startswith(value, F.lit("#")), F.lit(False))


def decode_csv_lenient(
    df: DataFrame,
    fields: Sequence[Field],
    value_col: str = "value",
    skip_comments: bool = False,
    keep: Sequence[str] | None = None,
    empty_text: bool = False,
) -> DataFrame:
    """Decode ``value_col`` by position into ``fields``.

    NULL and empty messages are dropped; every other message gives one row.
    With ``skip_comments`` a message whose first character is ``#`` is dropped
    first (white space before the ``#`` makes it data).  Header lines are data.
    With ``empty_text`` a quoted empty field is empty text instead of NULL.
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != value_col]
    v = F.col(value_col)
    kept = df.where(v.isNotNull() & (v != ""))
    if skip_comments:
        kept = kept.where(~is_comment(v))
    parsed = csv_fields(v, [f.name for f in fields], empty_text)
    return kept.withColumn("_raw", parsed).select(
        *carried, *[convert_text(F.col("_raw")[f.name], f).alias(f.name) for f in fields]
    )


def first_csv_field(value: Column) -> Column:
    """The first CSV field of a message, under the decoding quote rules."""
    return csv_fields(value, ["msg"])["msg"]


_NEEDS_QUOTES = r"(?s)[,\"\r\n]|^\s|\s$"


def csv_quote(text: Column) -> Column:
    """One CSV field for ``text``: quoted (inner quotes doubled) when needed.

    NULL becomes an empty field; empty text becomes ``""``.
    """
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when((text == "") | text.rlike(_NEEDS_QUOTES), quoted)
        .otherwise(text)
    )


def csv_encode(fields: Sequence[Field]) -> Column:
    """One CSV line per row: the fields in order, each quoted when needed."""
    parts = []
    for f in fields:
        text = render_text(F.col(f.name), f)
        parts.append(csv_quote(text) if f.kind == "string" else F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)
