"""Map licence codes to provider names."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.schema import LICENCE, to_sql_literals, quoted

# Providers reported by name, keyed by licence code, and the fallback name for all others.
PROVIDERS = {"HV0003": "Uber", "HV0005": "Lyft"}
OTHERS = "Others"

SERVICE_NAMES = (*PROVIDERS.values(), OTHERS)


def service_name(
    licence_col: str = LICENCE, providers: Mapping[str, str] = PROVIDERS
) -> Column:
    """Look up the provider name by exact code match. Unknown, unnormalized or null codes map to `Others`."""
    cases = " ".join(
        f"WHEN {to_sql_literals(code)} THEN {to_sql_literals(name)}"
        for code, name in providers.items()
    )
    return (
        F.expr(f"CASE {quoted(licence_col)} {cases} ELSE {to_sql_literals(OTHERS)} END")
        if providers
        else F.lit(OTHERS)
    )


def tidy_code(code_col: str) -> Column:
    """Normalize a code by trimming spaces and uppercasing ASCII letters. Other characters are unchanged."""
    return F.translate(F.trim(code_col), string.ascii_lowercase, string.ascii_uppercase)
