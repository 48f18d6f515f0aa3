"""Reading JSON values that come as text."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE, END = (f"{name}-{secrets.token_hex(8)}" for name in ("value", "end"))


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """The same rows, in a session where the last of an object's equal keys counts, not as an error."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def json_object(text: Column) -> Column:
    """The text as a VARIANT if it is one complete JSON object and nothing else, or else null.

    The parser ignores what follows a value. A second key put behind the text is therefore only
    found if the text ends where its object ends. No text can imitate the keys, as they are drawn anew
    in each process.
    """
    whole = F.try_parse_json(F.concat(F.lit(f'{{"{VALUE}":'), text, F.lit(f',"{END}":0}}')))
    keys = F.try_variant_get(whole, "$", "map<string,variant>")
    complete = (F.size(keys) == 2) & keys[END].isNotNull() & text.rlike(r"^\s*\{")
    return F.when(complete, keys[VALUE])


def typed_value(value: Column, spark_type: str) -> Column:
    """A VARIANT's value in this type; null if it has another form, such as a fraction for a whole number."""
    text = F.try_variant_get(value, "$", "string")
    if spark_type == "string":
        return text
    if spark_type == "bigint":
        text = F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), text)
    return text.try_cast(spark_type)
