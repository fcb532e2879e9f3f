"""Truthiness of optional JSON flags and the shipment classes built on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical JSON texts (as ``to_json`` of a parsed variant spells them) whose
# value is false: null, false, the empty string, the empty array and the empty
# object. Numbers equal to zero are false as well and are tested separately.
FALSY_JSON = ("null", "false", '""', "[]", "{}")

ON_TIME, DELAYED, UNDELIVERED = "on_time", "delayed", "undelivered"


def json_truthy(text: Column) -> Column:
    """Whether raw JSON text holds a true value; never null.

    False when the text is null (field absent) or blank, or the JSON is null,
    false, a number equal to zero, "", [] or {}. Everything else is true,
    including the strings "false" and "0", negative numbers, [0] and non-empty
    objects. Text that does not parse as JSON is a present, non-empty value and
    counts as true.
    """
    # Common spellings are decided on the text alone; only the rest is parsed.
    bare = F.trim(text)
    value = F.try_parse_json(text)
    canonical = F.to_json(value)
    blank = F.regexp_replace(text, r"^\s+|\s+$", "") == ""
    number = canonical.rlike(r"^-?[0-9]")
    falsy = (F.when(text.isNull(), True)
              .when(bare.isin(*FALSY_JSON, "0"), True)
              .when(bare.isin("true", "1"), False)
              .when(blank, True)
              .when(value.isNull(), False)
              .when(canonical.isin(*FALSY_JSON), True)
              .when(number, F.coalesce(F.try_variant_get(value, "$", "double") == 0, F.lit(False)))
              .otherwise(False))
    return ~falsy


def shipment_class(status: Column, late: Column) -> Column:
    """'on_time' when status is exactly 'delivered' (late is then not looked at),
    else 'delayed' when the late flag is true, else 'undelivered'. A null status
    is never on time."""
    return (F.when(status == F.lit("delivered"), F.lit(ON_TIME))
             .when(json_truthy(late), F.lit(DELAYED))
             .otherwise(F.lit(UNDELIVERED)))
