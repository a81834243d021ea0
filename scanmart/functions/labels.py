"""Text labels of the usage reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmart.functions.time import calendar_age


def subscription_label(expiry: Column, user_status: Column, as_of: Column) -> Column:
    """License state of a membership at the run instant.

    ``expiry`` is the license expiry as a timestamp; "today" is 00:00 of as_of's date.
    First match wins:

    - expiry after today, user Deleted: 'User Deleted'
    - expiry after today, user Active: 'Subscription will expire in {d} days {h} Hours '
      where d and h are the day and hour parts of expiry - as_of (trailing blank kept)
    - no expiry, Deleted: 'User Deleted'; no expiry, Active: 'Free package subscription'
    - expiry before today: 'Expired'
    - otherwise (expiry exactly today 00:00): 'Subscription expired'
    """
    today = F.to_timestamp(F.to_date(as_of))
    hours = F.timestamp_diff("HOUR", as_of, expiry)
    days_part = (hours / 24).cast("long")
    hours_part = hours - days_part * 24
    countdown = F.concat(
        F.lit("Subscription will expire in "),
        days_part.cast("string"),
        F.lit(" days "),
        hours_part.cast("string"),
        F.lit(" Hours "),
    )
    return (
        F.when((expiry > today) & (user_status == "Deleted"), F.lit("User Deleted"))
        .when((expiry > today) & (user_status == "Active"), countdown)
        .when(expiry.isNull() & (user_status == "Deleted"), F.lit("User Deleted"))
        .when(expiry.isNull() & (user_status == "Active"), F.lit("Free package subscription"))
        .when(expiry < today, F.lit("Expired"))
        .otherwise(F.lit("Subscription expired"))
    )


def tenure_days_text(created: Column, deleted: Column) -> Column:
    """Account lifetime in days as text; a zero-day lifetime shows as '1'. NULL-safe."""
    days = F.datediff(deleted, created)
    return F.when(days == 0, F.lit("1")).otherwise(days.cast("string"))


def tenure_months_text(created: Column, deleted: Column) -> Column:
    """Account lifetime as '{m} Month {d} Day ' with whole years dropped.

    The month part is left out when it is 0; a day part of 0 shows as '1 Day '.
    NULL when either date is NULL.
    """
    _, months, days = calendar_age(created, deleted)
    month_part = F.when(months == 0, F.lit("")).otherwise(
        F.concat(months.cast("string"), F.lit(" Month "))
    )
    day_part = F.when(days == 0, F.lit("1 Day ")).otherwise(
        F.concat(days.cast("string"), F.lit(" Day "))
    )
    return F.concat(month_part, day_part)
