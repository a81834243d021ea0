"""Row filters shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def excluded_email(email: Column, suffixes: Sequence[str], emails: Sequence[str]) -> Column:
    """True when an e-mail is excluded from the user and churn reports.

    A NULL e-mail is always excluded; otherwise an e-mail is excluded when it ends with one
    of ``suffixes`` ignoring case (no '@' anchor, no trimming) or equals one of ``emails``
    exactly.
    """
    cond = email.isNull()
    lowered = F.lower(email)
    for suffix in suffixes:
        cond = cond | lowered.endswith(suffix.lower())
    if emails:
        cond = cond | email.isin(list(emails))
    return cond


def exclusion_rule(email: Column, suffixes: Sequence[str], emails: Sequence[str]) -> Column:
    """The first exclusion rule an e-mail meets: 'null', 'suffix', 'address', else NULL."""
    lowered = F.lower(email)
    suffix_hit = F.lit(False)
    for suffix in suffixes:
        suffix_hit = suffix_hit | lowered.endswith(suffix.lower())
    address_hit = email.isin(list(emails)) if emails else F.lit(False)
    return (
        F.when(email.isNull(), F.lit("null"))
        .when(suffix_hit, F.lit("suffix"))
        .when(address_hit, F.lit("address"))
    )


def drop_excluded(df: DataFrame, email_col: str, suffixes, emails) -> DataFrame:
    return df.where(~excluded_email(F.col(email_col), suffixes, emails))

