"""Declarative log formats: a list of fields, each with a name, a regex pattern and a data type.

Fields are extracted independently, so their order in a line and the text between them do not
matter. Missing or malformed fields become null, so a bad line never fails a job.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.clock import parse_utc


@dataclass(frozen=True)
class Field:
    """A field to parse from a log line.

    Attributes:
        name: The output column name.
        pattern: A Java regular expression. The first match in the line is used.
        data_type: A Spark SQL type. Timestamps are parsed as UTC.
        group: The capture group that contains the value; 0 is the whole match.
        normalize: Normalizes the matched text before it is cast to ``data_type``.
    """

    name: str
    pattern: str
    data_type: str = "string"
    group: int = 1
    normalize: Callable[[Column], Column] | None = None

    def extract(self, line: Column | str = "line") -> Column:
        """Return the matched text, or '' if the pattern does not match."""
        return F.regexp_extract(line, f"(?s){self.pattern}", self.group)

    def convert(self, text: Column) -> Column:
        """Cast extracted text to ``data_type``, returning null if it is empty or invalid."""
        text = F.nullif(text, F.lit(""))
        if self.normalize:
            text = self.normalize(text)
        return (
            parse_utc(text)
            if self.data_type.lower() == "timestamp"
            else text.try_cast(self.data_type)
        )

    def parse(self, line: Column | str = "line") -> Column:
        return self.convert(self.extract(line)).alias(self.name)


# The standard sensor log format. The dot in the measurement patterns matches any character, so '123'
# and '1e5' parse as numbers, '12' does not match, and '1,5' matches but fails the cast.
TIMESTAMP = Field(
    "event_timestamp", r"(\d{1,4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)", "timestamp"
)
SENSOR = Field("sensor_id", r"sensor\[(\d+)\]", "bigint")
TEMPERATURE = Field("temperature", r"temperature\s(-?\d+.\d+)", "double")
VIBRATION = Field("vibration", r"vibration\s(-?\d+.\d+)", "double")

STANDARD_FIELDS = (TIMESTAMP, SENSOR, TEMPERATURE, VIBRATION)

# ASCII word boundaries. The behaviour of \b next to non-ASCII letters depends on the Java version.
_WORD_START = r"(?<!\w)"
_WORD_END = r"(?!\w)"

NUMBER_PATTERN = r"[-+]?\d+(?:[.,]\d+)?(?:[eE][-+]?\d+)?"
TIMESTAMP_PATTERN = r"\d{4}[-/]\d\d?[-/]\d\d?[ Tt]\d\d?:\d\d?:\d\d?"


def decimal_point(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def iso_separators(text: Column) -> Column:
    return F.translate(text, "/Tt", "-  ")


def numeric_field(name: str, ignore_case: bool = False) -> Field:
    """Build a field for the number after the word ``name``, allowing a sign, decimal comma and exponent."""
    flags = "(?i)" if ignore_case else ""
    return Field(
        name,
        rf"{flags}{_WORD_START}{name}\s+({NUMBER_PATTERN})",
        "double",
        normalize=decimal_point,
    )


# A lenient format that adds the log level and accepts values the standard format cannot parse.
TOLERANT_FIELDS = (
    Field(
        "level",
        rf"(?i){_WORD_START}(INFO|WARN|ERROR|FATAL){_WORD_END}",
        normalize=F.upper,
    ),
    Field(
        "event_timestamp",
        TIMESTAMP_PATTERN,
        "timestamp",
        group=0,
        normalize=iso_separators,
    ),
    Field("sensor_id", f"(?i){SENSOR.pattern}", "bigint"),
    numeric_field("temperature", ignore_case=True),
    numeric_field("vibration", ignore_case=True),
)


def fields_from_json(text: str) -> list[Field]:
    """Parse field definitions from a JSON array of objects with ``name``, ``pattern`` and ``data_type``.

    Double fields accept a decimal comma, and timestamp fields accept slashes or a 'T' separator.
    """
    normalizers = {"timestamp": iso_separators, "double": decimal_point}
    return [
        Field(**entry, normalize=normalizers.get(entry.get("data_type")))
        for entry in json.loads(text)
    ]
