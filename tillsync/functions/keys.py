"""How journal entries name rows.

Entries carry key values as text. Ticket-line numbers arrive right-padded to 11
characters by most clients and unpadded by some, so line keys are compared as the
integer of the trimmed text; anything that is not an integer (``#3``) names no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed_line(key2_val: Column) -> Column:
    """Line number text without surrounding spaces."""
    return F.trim(key2_val)


def line_key(key2_val: Column) -> Column:
    """Integer line number named by an entry, NULL when absent or not an integer."""
    return F.trim(key2_val).try_cast("int")


def entries_of(journal: DataFrame, keys=("source_id", "id")) -> DataFrame:
    """One row per journal entry: re-exported copies of an entry collapse to one.

    Copies of a ``(source_id, id)`` are identical, so any one stands for all. The
    aggregate behind ``dropDuplicates`` runs a partial pass before the shuffle, so
    even a very large group of copies is reduced map-side. Filter the journal first
    where possible: copies pass or fail together, and the filter reaches the scan.
    """
    return journal.dropDuplicates(list(keys))


def per_source(table: DataFrame) -> DataFrame:
    """Broadcast a table with one row per source (or per source and phase).

    Its size is bounded by the number of store databases, not by the data.
    Joined on ``source_id`` alone as a shuffle join it would send every row of
    the largest store to a single task; broadcast, each task joins locally."""
    return F.broadcast(table)
