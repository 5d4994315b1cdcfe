"""Serialise and parse the marker-delimited records used for text model input and output."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    split,
)

# Delimiter lines that mark the start and end of a record.
START_MARKER = "<|startoftext|>"
END_MARKER = "<|endoftext|>"

RECORD_PREFIX = START_MARKER + "\n"
RECORD_SUFFIX = "\n" + END_MARKER

# Match from the first start marker to the last end marker. The atomic group avoids rescanning
# samples that have no end marker.
BODY_PATTERN = rf"(?s)\A(?>.*?{re.escape(RECORD_PREFIX)})(.*){re.escape(RECORD_SUFFIX)}"


def render_record(fields: Sequence[Column]) -> Column:
    """Serialise a record as newline-terminated lines: the start marker, one line per field and the end marker."""
    lines = [coalesce(field.cast("string"), lit("")) for field in fields]
    return concat_ws("\n", lit(START_MARKER), *lines, lit(END_MARKER), lit(""))


def split_records(sample: Column) -> Column:
    """Split a sample into record bodies, or return null if no start marker is followed by an end marker."""
    body = get(regexp_extract_all(sample, lit(BODY_PATTERN)), 0)
    return split(body, re.escape(RECORD_SUFFIX + "\n" + RECORD_PREFIX))
