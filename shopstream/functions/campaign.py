"""Campaign naming from page URLs.

A campaign page is named by the ASCII letters and digits directly after the
first ``sale/`` in its URL that is followed by at least one of them,
lower-cased.  The match is case-sensitive and unanchored: ``/wholesale/x1``
names ``x1`` and ``/SALE/x1`` names nothing.  No match gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Regular expression for the campaign segment of a URL.
CAMPAIGN_PATTERN = "sale/[a-zA-Z0-9]+"
_PREFIX_LEN = len("sale/")

# Body of the SQL function, so SQL users get the same native expression.
CAMPAIGN_SQL_BODY = (
    f"lower(substr(regexp_substr(url, '{CAMPAIGN_PATTERN}'), {_PREFIX_LEN + 1}))")


def campaign_name(url: Column | str) -> Column:
    """Column expression naming the campaign of ``url`` (NULL if none)."""
    u = F.col(url) if isinstance(url, str) else url
    match = F.regexp_substr(u, F.lit(CAMPAIGN_PATTERN))
    return F.lower(F.substring(match, _PREFIX_LEN + 1, 1 << 30))


def register_campaign_function(spark: SparkSession, name: str = "campaign_name") -> str:
    """Register ``name(url)`` as a session SQL function and return its name.

    It is a SQL function, not a Python UDF, so the optimizer inlines it as a
    native expression and no Python worker is involved.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(url STRING) "
        f"RETURNS STRING RETURN {CAMPAIGN_SQL_BODY}")
    return name
