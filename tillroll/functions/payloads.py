"""Strict parsing of JSON payloads.

``from_json`` stops after the first value and ignores trailing content, so two concatenated
messages would parse as one. The payload is therefore wrapped in an envelope,

    {"<sentinel>": [<payload>, {"<sentinel>": true}]}

and is valid only if the sentinel object is the second element. The sentinel key is random, so a
payload cannot forge that object, or close and reopen the envelope.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when
from pyspark.sql.types import ArrayType, StructType

SENTINEL_KEY = f"s{secrets.token_hex(6)}"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_envelope(payload: Column, schema: StructType) -> Column:
    """Wrap and parse a payload using ``schema``; pass the result to :func:`unwrap_envelope`."""
    envelope_json = concat(
        lit(f'{{"{SENTINEL_KEY}":['), payload, lit(f',{{"{SENTINEL_KEY}":true}}]}}')
    )
    array_type = ArrayType(StructType([*schema]).add(SENTINEL_KEY, "boolean"))
    return from_json(
        envelope_json,
        StructType().add(SENTINEL_KEY, array_type).add("corrupt", "string"),
        STRICT_JSON_OPTIONS,
    )


def unwrap_envelope(envelope: Column) -> Column:
    """Return the payload struct, or null unless it was exactly one object matching the schema."""
    payload, sentinel = (get(envelope[SENTINEL_KEY], index) for index in (0, 1))
    return when(envelope["corrupt"].isNull() & sentinel[SENTINEL_KEY], payload)
