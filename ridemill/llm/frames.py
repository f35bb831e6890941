"""DataFrame helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.schema import quoted
from ridemill.scratch import materialize

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the given columns as `id` and `text`, replacing null text with an empty string."""
    return docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )


def id_field(df: DataFrame) -> str:
    """Return the DDL definition of the `id` column, for output schemas that pass it through."""
    return f"id {df.schema['id'].dataType.simpleString()}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references one of its fields.
    """
    fields = F.inline(F.array(struct))
    new_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in new_names), fields
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prepare_join_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize the narrow `keys_df` for a join with texts. Broadcast it if small; otherwise leave it to shuffle."""
    materialized_df = materialize(keys_df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_KEYS
        else materialized_df
    )
