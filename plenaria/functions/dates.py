"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_first(text: Column | str, strict: bool = False) -> Column:
    """Parse ``d/M/yyyy`` text, one- or two-digit day and month.

    ``strict`` raises on text that is not a valid date; otherwise such text
    becomes NULL.  The pattern ``d/M/yyyy`` accepts padded and unpadded parts,
    whereas ``dd/MM/yyyy`` would reject ``7/2/2007``.
    """
    col = F.col(text) if isinstance(text, str) else text
    shaped = col.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    if strict:
        return F.when(
            shaped, F.to_date(col, "d/M/yyyy")
        ).otherwise(
            F.when(col.isNull(), F.lit(None).cast("date")).otherwise(
                F.raise_error(F.concat(F.lit("not a day-first date: "), col)).cast("date")
            )
        )
    return F.when(shaped, F.try_to_date(col, "d/M/yyyy"))


def minutes_of_day(time_text: Column | str) -> Column:
    """Minutes since midnight of ``H:MM`` text, so ``9:30`` sorts before ``18:05``."""
    col = F.col(time_text) if isinstance(time_text, str) else time_text
    parts = F.split(F.trim(col), ":")
    hours = F.get(parts, 0).try_cast("int")
    minutes = F.get(parts, 1).try_cast("int")
    return hours * 60 + minutes


def ballot_order(
    date_col: str = "vote_date", time_col: str = "vote_time", id_col: str = "roll_call_id"
) -> Column:
    """Total order of ballots: day, time of day, then roll-call id.

    Used as the ordering key of ``max_by`` / ``min_by`` so that "latest" and
    "first" never depend on physical row order.
    """
    return F.struct(
        F.col(date_col).alias("d"),
        minutes_of_day(time_col).alias("m"),
        F.col(id_col).alias("r"),
    )


def latest_of(value: Column, order: Column | None = None) -> Column:
    """The value at the latest ballot, as ``max_by`` over the ballot order.

    Two ballots of one member in one roll call share their order key; the
    value itself is the last key, so among such rows the pick is the same
    on every run and every partitioning, and a struct value is never mixed
    across rows.
    """
    order = ballot_order() if order is None else order
    return F.max_by(value, F.struct(order.alias("o"), value.alias("v")))


def earliest_of(value: Column, order: Column | None = None) -> Column:
    """The value at the earliest ballot; ties broken by the value as in :func:`latest_of`."""
    order = ballot_order() if order is None else order
    return F.min_by(value, F.struct(order.alias("o"), value.alias("v")))


def month_index(date_col: Column) -> Column:
    """Months since year 0: ``year * 12 + month - 1``."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def end_of_day(date_col: Column) -> Column:
    """The last second of a day as TIMESTAMP_NTZ."""
    return start_of_day(F.date_add(date_col, 1)) - F.expr("INTERVAL '1' SECOND")


def start_of_day(date_col: Column) -> Column:
    """Midnight of a day as TIMESTAMP_NTZ."""
    return date_col.cast("timestamp_ntz")
