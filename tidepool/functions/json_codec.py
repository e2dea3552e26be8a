"""JSON message decoding and encoding as Spark expressions.

A message decodes when its text, ignoring surrounding white space and at most
one trailing comma, is exactly one JSON object.  Fields are read as text
leaves (a non-string scalar keeps its JSON text) and converted afterwards, so
``"17"`` and ``17`` both give the integer 17 while ``"x"`` gives NULL.

Lenient decoding drops undecodable messages and turns bad fields into NULL.
Strict decoding fails the job on the first bad message, absent field or
unconvertible value; the check sits in a filter, so the optimizer cannot prune
it away even when a query reads none of the checked fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.layout import Field, convert_text, render_text

# JSON white space, stripped around the payload.
_WS = " \t\r\n"
_MARKER = "_end_of_message"


def json_payload(value: Column) -> Column:
    """The message text without surrounding white space and one trailing comma.

    Linear in the message length: two trims and a one-character check.
    """
    t = F.btrim(value, F.lit(_WS))
    without_comma = t.substr(F.lit(1), F.length(t) - 1)
    return F.when(F.endswith(t, F.lit(",")), F.btrim(without_comma, F.lit(_WS))).otherwise(t)


def _leaf_schema(fields: Sequence[Field]) -> str:
    return "".join(f"`{f.name}` STRING, " for f in fields)


def _decode_columns(df: DataFrame, value_col: str, fields: Sequence[Field], with_keys: bool = True) -> DataFrame:
    """Add ``_ok`` (one JSON object), ``_raw`` (text leaves) and, optionally, ``_keys``.

    The payload is put before a marker object in an array.  If exactly these
    two elements parse, it is one JSON object: scalars, nested arrays and
    ``null`` give a NULL element or no array, and text after the object leaves
    the marker out.  The key list (a second parse) is only needed to tell an absent
    field from an explicit null, which strict decoding checks.
    """
    payload = json_payload(F.col(value_col))
    as_array = F.from_json(
        F.concat(F.lit("["), payload, F.lit(f',{{"{_MARKER}":"1"}}]')),
        f"ARRAY<STRUCT<{_leaf_schema(fields)}`{_MARKER}` STRING>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    whole = (F.size("_arr") == 2) & F.get("_arr", 0).isNotNull() & (F.get("_arr", 1)[_MARKER] == "1")
    out = (
        df.withColumn("_arr", as_array)
        .withColumn("_ok", F.coalesce(whole, F.lit(False)))
        .withColumn("_raw", F.get("_arr", 0))
        .drop("_arr")
    )
    return out.withColumn("_keys", F.json_object_keys(payload)) if with_keys else out


def _typed(fields: Sequence[Field]) -> list[Column]:
    return [convert_text(F.col("_raw")[f.name], f).alias(f.name) for f in fields]


def decode_json_lenient(
    df: DataFrame, fields: Sequence[Field], value_col: str = "value", keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``value_col`` leniently into ``fields``.

    Messages that are not one JSON object are dropped; an absent, null or
    unconvertible field becomes NULL; other fields are ignored.  ``keep`` names
    the input columns carried through (default: all but ``value_col``).
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != value_col]
    return (
        _decode_columns(df, value_col, fields, with_keys=False)
        .where("_ok")
        .select(*carried, *_typed(fields))
    )


def strict_failures(fields: Sequence[Field]) -> Column:
    """The first reason a decoded row breaks strict rules, or NULL if it passes.

    Uses the ``_ok``, ``_keys`` and ``_raw`` columns added by decoding.
    """
    required = F.array(*[F.lit(f.name) for f in fields])
    missing = F.size(F.array_except(required, F.col("_keys"))) > 0
    bad = [
        (f, F.col("_raw")[f.name].isNotNull() & convert_text(F.col("_raw")[f.name], f).isNull())
        for f in fields
        if f.kind != "string"
    ]
    reason = F.when(~F.col("_ok"), F.lit("not_object")).when(missing, F.lit("missing_field"))
    for f, cond in bad:
        reason = reason.when(cond, F.lit(f"bad_{f.name}"))
    return reason


def decode_json_strict(
    df: DataFrame, fields: Sequence[Field], value_col: str = "value", keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``value_col`` strictly: any bad message fails the whole job.

    A message fails when it is not one JSON object, lacks a declared field, or
    holds a non-null value that lenient decoding would turn into NULL.  An
    explicit JSON null passes as NULL.
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != value_col]
    reason = strict_failures(fields)
    check = F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("strict JSON decoding failed: "), reason))
    )
    return (
        _decode_columns(df, value_col, fields)
        .where(check)
        .select(*carried, *_typed(fields))
    )


def quarantine_reasons(df: DataFrame, fields: Sequence[Field], value_col: str = "value") -> DataFrame:
    """Tag every message with the first strict rule it breaks (NULL: passes).

    Reasons, in order of checking: ``null_value``, ``not_object``,
    ``missing_field`` and ``bad_<field>`` for each non-text field.  Adds the
    column ``reason`` and the typed ``fields``; rows are never dropped.
    """
    reason = F.when(F.col(value_col).isNull(), F.lit("null_value")).otherwise(strict_failures(fields))
    carried = list(df.columns)
    return _decode_columns(df, value_col, fields).select(
        *carried, reason.alias("reason"), *_typed(fields)
    )


def json_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """A row for each top-level field of each message that is one JSON object.

    Adds ``field`` (its exact name) and ``kind``: null, string, number or other.
    A name that a message repeats gives one row, with the kind of its last value.
    ``value_col`` is dropped; ``df`` may have no column ``key``.
    """
    # Without this setting, an object that repeats a name at any depth parses to NULL.
    # Spark may read it again when it plans later queries, so it stays set.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    carried = [c for c in df.columns if c != value_col]
    parsed = _decode_columns(df, value_col, [], with_keys=False).where("_ok").select(
        *carried, F.try_parse_json(json_payload(F.col(value_col))).alias("_v"))
    found = parsed.lateralJoin(df.sparkSession.tvf.variant_explode(F.col("_v").outer()))
    kind = F.schema_of_variant("value")
    return found.select(
        *carried, F.col("key").alias("field"),
        F.when(kind == "VOID", "null").when(kind == "STRING", "string")
        .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), "number").otherwise("other").alias("kind"))


def json_encode(fields: Sequence[Field]) -> Column:
    """One JSON object per row with exactly ``fields`` as keys.

    NULL is written as null, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC,
    integers as JSON numbers and text unchanged.
    """
    parts = [render_text(F.col(f.name), f, for_json=True).alias(f.name) for f in fields]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
