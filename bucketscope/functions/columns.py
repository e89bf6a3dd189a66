"""Column expressions shared by the operators. All are Spark built-ins (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "/"
DEFAULT_MAX_DEPTH = 5


def numeric_long(token: Column) -> Column:
    """A decimal token as a long; null for '-', empty, non-numeric or out-of-range text."""
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("long"))


def request_time(bracketed: Column) -> Column:
    """The log's bracketed request time without its last six characters, as a UTC instant.

    The offset (``+0000``, ``-0500``...) is cut off and not applied, so the clock time is
    read as UTC whatever the offset says. The explicit ``+0000`` keeps the result
    independent of the session time zone; text that is not a valid time gives null.
    """
    clock = F.call_function("substr", bracketed, F.lit(1), F.length(bracketed) - 6)
    return F.try_to_timestamp(F.concat(clock, F.lit(" +0000")), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant such as ``2026-12-17T01:00:00.000Z`` as a timestamp; null if invalid."""
    return text.try_cast("timestamp")


def top_prefix(key: Column) -> Column:
    """The key's first '/'-separated segment, or the whole key when it has no '/'."""
    return F.substring_index(key, SEPARATOR, 1)


def segment_count(key: Column) -> Column:
    """Number of '/'-separated segments of a key, empty segments included."""
    return F.length(key) - F.length(F.replace(key, F.lit(SEPARATOR), F.lit(""))) + 1


def prefix_depth(key: Column, max_depth: int | None = DEFAULT_MAX_DEPTH) -> Column:
    """How many folder prefixes a key has: ``min(max(n - 1, 1), max_depth)`` for n segments.

    A one-segment key is its own level-1 prefix; ``max_depth=None`` removes the cap.
    """
    depth = F.greatest(segment_count(key) - 1, F.lit(1))
    if max_depth is not None:
        if max_depth < 1:
            raise ValueError("max_depth must be at least 1")
        depth = F.least(depth, F.lit(max_depth))
    return depth


def key_prefixes(key: Column, max_depth: int | None = DEFAULT_MAX_DEPTH) -> Column:
    """Array of ``struct(prefix_level, prefix)`` for every folder prefix of ``key``.

    The prefix at level L is the key up to (not including) its L-th '/'. No separator is
    added at the end: ``a/b/`` gives ``a`` and ``a/b``; ``/f`` gives the empty string.
    """
    levels = F.sequence(F.lit(1), prefix_depth(key, max_depth))
    return F.transform(
        levels,
        lambda level: F.struct(
            level.cast("long").alias("prefix_level"),
            F.call_function("substring_index", key, F.lit(SEPARATOR), level).alias("prefix"),
        ),
    )


def utc_literal(instant: dt.datetime | str | None) -> Column:
    """A timestamp literal for a UTC instant given as a naive/aware datetime or ISO text; the current time if None."""
    if instant is None:
        return F.current_timestamp()
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"), "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def window_start(as_of: Column, days: int) -> Column:
    """The lower bound of a trailing window of ``days`` days ending at ``as_of``."""
    return as_of - F.make_dt_interval(F.lit(days))


def is_read(operation: Column) -> Column:
    """Read operations: any operation whose name contains 'get', in any case."""
    return operation.rlike("(?i)GET")


def http_status(token: Column) -> Column:
    """The HTTP status field as an int (null for '-' or empty)."""
    return F.when(token.rlike(r"^[0-9]+$"), token.try_cast("int"))


def evaluate_once(df, column, name: str, keep: tuple[str, ...]):
    """Select ``keep`` and ``column`` as ``name``, evaluating ``column`` exactly once per row.

    Filters on values derived from an expensive expression (a regular expression over a
    whole line) would otherwise be pushed below the projection with the expression
    substituted into each condition, re-running it per condition. Computing it inside a
    one-row generator keeps it in place: the optimizer does not push conditions on
    generated columns below the generator.
    """
    return df.select(*keep, F.inline(F.array(F.struct(column.alias(name)))))
