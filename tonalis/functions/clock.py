"""UTC days and hours in any session time zone, and the post times that clients report."""

from __future__ import annotations

from pyspark.sql import functions as F


def utc_day(instant) -> F.Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant) -> F.Column:
    """The start of the UTC hour of an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def client_timestamp(raw) -> F.Column:
    """The client's post time: ISO 8601 (with 'T' or a space) or epoch millis.

    A stamp without a zone is UTC.
    """
    s = F.trim(raw)
    millis = F.when(s.rlike(r"^[0-9]{11,14}$"), F.timestamp_millis(s.cast("bigint")))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"),
                 F.try_to_timestamp(F.when(s.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), s)
                                    .otherwise(F.concat(s, F.lit("Z")))))
    return F.coalesce(millis, iso)
