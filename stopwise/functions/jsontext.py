"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit, map_keys

from stopwise.functions.columns import ColumnOrName, as_column


def parse_complete_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one complete JSON value.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content. To detect
    both, the text is wrapped in a map with a trailing sentinel entry, and rejected unless the sentinel is parsed.
    """
    wrapped = concat(lit('{"value":'), as_column(text), lit(',"end":null}'))
    entries = from_json(
        wrapped, f"map<string, {data_type}>", {"allowSingleQuotes": "false"}
    )
    complete = F.filter(
        array(entries),
        lambda parsed: map_keys(parsed) == array(lit("value"), lit("end")),
    )
    return get(complete, 0)["value"]
