"""CSV text rules as native Column expressions.

A file's text splits into lines at ``\\n`` (a ``\\r`` before it is dropped).
Fields split at commas outside double quotes: a quote opens a quoted span that
runs to the next quote, so ``""`` inside a quoted field reads as one quote.
Quotes that enclose a whole field are removed. The tokenizer is one regular
expression evaluated by the JVM, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its separating comma: plain characters or quoted spans. The
# record is matched with a comma put in front, so every match is non-empty.
FIELD_TOKEN = r',((?:[^",]++|"[^"]*+"?)*+)'

# One record of a written CSV file: like a field run, but commas are allowed and
# the record ends at a newline outside quotes.
RECORD_TOKEN = r'((?:[^"\n]++|"[^"]*+"?)*+)\n'


def split_lines(content: Column) -> Column:
    """The lines of a file's text (a trailing empty line when it ends with ``\\n``)."""
    return F.split(content, "\n", -1)


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def fields(record: Column) -> Column:
    """The raw field texts of one record, quotes as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_TOKEN), 1)


def unquote_all(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r'(?s)^".*"\z'),
            F.regexp_replace(t.substr(F.lit(2), F.length(t) - F.lit(2)), '""', '"'),
        ).otherwise(t),
    )


def records_of_written_file(content: Column) -> Column:
    """The records of a CSV file we wrote, each without its line end; quoted line breaks stay inside."""
    return F.regexp_extract_all(content, F.lit(RECORD_TOKEN), 1)
