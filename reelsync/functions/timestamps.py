"""Change-time expressions: ISO-8601 text, latest-of and the legacy CASE forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def from_micros(micros: int | None) -> dt.datetime | None:
    """Microseconds since the epoch -> an aware UTC datetime (None stays None).

    Instants are brought to the driver as ``unix_micros`` so their Python value
    never depends on the driver's local time zone.
    """
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)

# ISO-8601 date-time as cursors are saved: a date, 'T' or a blank, a time with
# an optional fraction of up to six digits and an optional +hh:mm / Z offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?\z"
HAS_OFFSET = r"([+-]\d{2}:\d{2}|Z)\z"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text -> UTC instant; text without an offset is UTC.

    ``-infinity`` (the saved form of "no cursor") and anything that is not such
    a date-time give NULL. The offset is made explicit before the cast, so the
    result does not depend on the session time zone.
    """
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.when(text.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def format_instant(ts: Column) -> Column:
    """Instant -> 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00', the saved cursor form.

    The fraction and its dot are left out when zero, as Python's isoformat does.
    Counted from the epoch in zone-free time, so the session zone and its clock
    changes have no part in it.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    # whole numbers throughout: a floating-point quotient can round up to the next second
    seconds = F.call_function("div", F.unix_micros(ts) - micros, F.lit(1_000_000))
    of_day = F.pmod(seconds, F.lit(86_400))
    clock = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.call_function("div", seconds - of_day, F.lit(86_400)).cast("int"), F.lit(0), F.lit(0), of_day)
    whole = F.replace(F.substring(clock.cast("string"), 1, 19), F.lit(" "), F.lit("T"))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(ts.isNotNull(), F.concat(whole, fraction, F.lit("+00:00")))


def latest(*cols: Column) -> Column:
    """Latest non-NULL instant of ``cols``; NULL only when all are NULL."""
    return F.greatest(*cols)


def legacy_movie_modified(film: Column, people: Column, genres: Column) -> Column:
    """The change time of the legacy movie build.

    A comparison with NULL never holds, so a film without genres gets NULL and a
    film with genres but no people gets the genres' time even when it is newer.
    """
    return (F.when((film >= people) & (film >= genres), film)
            .when(people >= genres, people)
            .otherwise(genres))


def legacy_credit_modified(film: Column, person: Column) -> Column:
    """The legacy credit change time: the film's when at or after the person's, else the person's."""
    return F.when(film >= person, film).otherwise(person)
