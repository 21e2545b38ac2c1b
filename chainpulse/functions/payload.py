"""Typed access to the JSON payload of a decoded event log.

Payload keys are case-sensitive. Each field is read as text: a JSON string
gives its content and a number gives its digits as written, so 256-bit
integers keep every digit. A missing key, JSON null, a null payload or text
that is not a JSON object gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.functions.json_text import json_object

# A field whose number has a fraction or an exponent, which parsing would spell anew.
_SPELLED_NUMBER = r'"\s*:\s*-?\d+(?:\.\d|[eE])'
# Everything up to such a field's colon, text by text, and the number. A match starts where
# the last one ended, so quotes inside texts are never taken for the ends of others.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_NUMBER_FIELD = rf'\G((?:[^"]++|{_STRING})*?{_STRING}\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}}])'

PAYLOAD_FIELDS = "role: string, sender: string, raffleId: string, buyer: string"


def payload(decoded_log: Column | str = "decoded_log") -> Column:
    """The payload as a struct of text fields ``role, sender, raffleId, buyer``; null if unreadable."""
    text = F.col(decoded_log) if isinstance(decoded_log, str) else decoded_log
    as_written = F.when(text.rlike(_SPELLED_NUMBER), F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"')).otherwise(text)
    return json_object(as_written, PAYLOAD_FIELDS)


def with_payload(df: DataFrame, name: str = "p") -> DataFrame:
    return df.withColumn(name, payload(F.col("decoded_log")))


def payload_fields(logs: DataFrame) -> DataFrame:
    """Event logs with their payload fields role, sender, raffle_id_text and buyer."""
    p = payload(F.col("decoded_log"))
    return logs.select(
        "tx_hash", "event_index", "contract_address", "event_name", "block_timestamp",
        p.getField("role").alias("role"),
        p.getField("sender").alias("sender"),
        p.getField("raffleId").alias("raffle_id_text"),
        p.getField("buyer").alias("buyer"),
    )


def raffle_key(contract: Column, raffle: Column) -> Column:
    """``<contract>_<raffle>``; null when either part is null."""
    return F.concat(contract, F.lit("_"), raffle)


def payload_problem(decoded_log: Column | str = "decoded_log") -> Column:
    """Why a payload cannot be read: 'null_payload', 'invalid_json', or null when fine.

    A payload is readable when it is a JSON object; surrounding white space is
    allowed, while truncated text, text after the object, single quotes, arrays
    and scalars are not.
    """
    c = F.col(decoded_log) if isinstance(decoded_log, str) else decoded_log
    return (
        F.when(c.isNull(), F.lit("null_payload"))
        .when(payload(c).isNull(), F.lit("invalid_json"))
    )
