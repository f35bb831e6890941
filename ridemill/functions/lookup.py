"""Dictionary lookups evaluated entirely in the JVM."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping[Any, str], strict: bool = False) -> Column:
    """Look up the string value for `key` in `mapping`.

    A null or unknown key returns null or, if `strict`, fails the job with an error that names the
    key. The mapping is embedded in the query plan, so join with a lookup table instead if it is large.
    """
    if mapping:
        map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
        value = F.try_element_at(map_col, key)
        key_exists = key.isin(list(mapping))
    else:
        value = F.lit(None).cast("string")
        key_exists = F.lit(False)
    if not strict:
        return value
    formatted_key = F.coalesce(
        F.concat(F.lit("'"), key.cast("string"), F.lit("'")), F.lit("null")
    )
    return F.when(key_exists, value).otherwise(
        F.raise_error(F.concat(F.lit("no dictionary entry for "), formatted_key))
    )
