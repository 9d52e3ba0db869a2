"""Key-value attribute records such as ``a=21&b=3&__src=x&&no=7``.

Rules:

* split on ``&``;
* drop segments starting with ``__`` (private attributes);
* split each remaining segment on ``=`` keeping inner empty fields and
  dropping trailing ones, and keep it only when that gives exactly two parts
  (so ``a=1=`` keeps ``a -> 1`` while ``a=``, ``a==1`` and ``a=1=2`` vanish);
* when a key repeats, the last kept segment wins.

Nothing is URL-decoded or trimmed. ``str_to_map`` is not usable here: it keeps
malformed pairs and fails on repeated keys.

The last-wins rule is done in O(n log n) per record: the kept pairs are
tagged with their position, sorted by (key, position), and a pair survives
when the next sorted pair has another key. All steps are native
higher-order functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def well_formed_pairs(value: Column) -> Column:
    """Array of ``[key, value]`` for the well-formed public segments, in
    record order (keys may repeat)."""
    segments = F.filter(F.split(value, "&", -1), lambda s: ~s.startswith("__"))
    parts = F.transform(segments, lambda s: F.split(F.rtrim(s, F.lit("=")), "=", -1))
    return F.filter(parts, lambda p: F.size(p) == 2)


def attribute_pairs(value: Column) -> Column:
    """Array of ``struct(k, i, v)`` for the well-formed public segments,
    sorted by key and then position ``i``."""
    valid = well_formed_pairs(value)
    tagged = F.transform(
        valid,
        lambda p, i: F.struct(p[0].alias("k"), i.alias("i"), p[1].alias("v")),
    )
    return F.array_sort(tagged)


def last_wins_map(sorted_pairs: Column) -> Column:
    """Map from the output of :func:`attribute_pairs`, keeping for each key
    the value of its last occurrence."""
    following = F.slice(sorted_pairs, 2, F.greatest(F.size(sorted_pairs) - 1, F.lit(0)))
    kept = F.zip_with(
        sorted_pairs,
        following,
        lambda cur, nxt: F.when(
            cur.isNotNull() & (nxt.isNull() | (nxt["k"] != cur["k"])), cur
        ),
    )
    entries = F.transform(
        F.filter(kept, lambda e: e.isNotNull()),
        lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")),
    )
    return F.map_from_entries(entries)


def attribute_map(value: Column) -> Column:
    """``MAP<STRING,STRING>`` of the public, well-formed attributes of a
    key-value record; null for a null record."""
    return last_wins_map(attribute_pairs(value))


def map_of_pairs(pairs: Column, value: Column) -> Column:
    """The attribute map from precomputed :func:`well_formed_pairs`: built
    directly when no key repeats (the common case), and through the sorted
    last-wins path otherwise."""
    keys = F.transform(pairs, lambda p: p[0])
    direct = F.map_from_arrays(keys, F.transform(pairs, lambda p: p[1]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(pairs), direct).otherwise(attribute_map(value))
