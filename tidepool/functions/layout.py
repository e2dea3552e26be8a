"""Declared record layouts: ordered, typed fields of a message.

A layout is what a table declaration gives a topic: the field names, their
order (CSV binds by position) and their types.  Each field converts from the
text leaf found in a message and renders back to text for an encoder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.values import int32_from_text, int64_from_text, wall_time_utc

KINDS = ("string", "int", "long", "timestamp")
# Timestamps are written with all six fraction digits so encoding is lossless.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "string"

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unsupported field type {self.kind!r}")

    @property
    def spark_type(self) -> str:
        return {"string": "string", "int": "int", "long": "bigint", "timestamp": "timestamp"}[self.kind]


def layout(spec: str) -> tuple[Field, ...]:
    """Parse ``"id string, age int, log_time timestamp"`` into fields."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(Field(name.strip(), kind.strip().lower()))
    return tuple(fields)


def convert_text(text: Column, field: Field) -> Column:
    """The typed value of a text leaf, NULL when it does not convert."""
    if field.kind == "int":
        return int32_from_text(text)
    if field.kind == "long":
        return int64_from_text(text)
    if field.kind == "timestamp":
        return wall_time_utc(text)
    return text


def render_text(value: Column, field: Field, for_json: bool = False) -> Column:
    """The value as an encoder writes it; integers stay numbers for JSON."""
    if field.kind == "timestamp":
        return F.date_format(value, TIMESTAMP_TEXT)
    if field.kind in ("int", "long"):
        return value if for_json else value.cast("string")
    return value


# Person events as declared on the person topics.
PERSON = layout(
    "id string, name string, gender string, age int, address string, log_time timestamp"
)

# Window-count rows as written to an output topic.
WINDOW_COUNT = layout("window_start timestamp, window_end timestamp, cnt long, gender string")
