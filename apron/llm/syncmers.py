"""Document fingerprints from closed syncmers, in native expressions only.

A k-mer is k consecutive code points. It is a closed syncmer if, of all its substrings of s code
points, the first or the last has the least hash (Edgar, "Syncmers are more sensitive than
minimizers for selecting conserved k-mers in biological sequences"). That depends on nothing outside
the k-mer, so a passage gets the same anchors wherever it stands. About 2 / (k - s + 1) of the
k-mers are chosen, and at least one of any k - s in a row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.llm.expressions import (
    BYTES_PER_POINT,
    code_points,
    index_range,
    let,
    slice_code_points,
)

# A text is hashed in stretches of this many tiles, which bounds the working arrays.
_TILES_PER_CHUNK = 128


def with_fingerprint(
    docs: DataFrame, text: str = "text", k: int = 32, s: int = 6
) -> DataFrame:
    """``docs`` with ``anchors`` and ``fingerprint``, which replace any columns of those names.

    Each row is fingerprinted on its own, so repeated rows stay and nothing is shuffled.
    """
    rows = docs.withColumn("anchors", anchors(text, k, s))
    return rows.withColumn("fingerprint", fingerprint("anchors"))


def anchors(text: ColumnOrName, k: int = 32, s: int = 6) -> Column:
    """The zero-based ``position`` and the ``hash`` of every closed syncmer of the whole text.

    An edge that ties for the least hash counts. A text too short to have any syncmer has one
    anchor, made from all of it; a null text is an empty one. k - s must be even and below 256.
    """
    if not (s > 0 and 0 < k - s < 256 and (k - s) % 2 == 0):
        raise ValueError("s must be positive, and k - s an even number from 2 to 254")
    stretch = _TILES_PER_CHUNK * (k - s) // 2

    def of_points(points: Column) -> Column:
        def anchor(position: Column, content: Column) -> Column:
            return F.struct(position.alias("position"), F.crc32(content).alias("hash"))

        def in_stretch(start: Column) -> Column:
            found = _closed_syncmer_positions(
                slice_code_points(points, start, stretch + k - 1), k, s
            )
            return F.transform(
                found,
                lambda at: anchor(start + at, slice_code_points(points, start + at, k)),
            )

        starts = index_range(_count_code_points(points) - k + 1, stretch)
        whole = F.array(anchor(F.lit(0), points))
        found = F.flatten(F.transform(starts, in_stretch))
        return let(
            found, lambda chosen: F.when(F.size(chosen) > 0, chosen).otherwise(whole)
        )

    return let(code_points(F.coalesce(to_column(text), F.lit(""))), of_points)


def fingerprint(anchors: ColumnOrName) -> Column:
    """The anchors as text: for each, two hex digits of distance to the last and eight of hash."""

    def spell(previous: Column, anchor: Column) -> Column:
        distance = anchor["position"] - F.zeroifnull(previous["position"])
        return F.lpad(F.hex(distance.cast("long") * 2**32 + anchor["hash"]), 10, "0")

    return F.array_join(_zip_with_previous(anchors, spell), "")


def anchor_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The Jaccard similarity, from 0 to 1, of two arrays of anchors under positional matching.

    Two anchors match if they are equal and so are the anchors before them, at the same distance.
    So a passage matches wherever it has moved, and a k-mer that is shared by chance doesn't.
    """
    return step_similarity(steps(left), steps(right))


def steps(anchors: ColumnOrName) -> Column:
    """The distinct steps from one anchor to the next, hashed; all that ``likeness`` compares."""
    return F.array_distinct(_zip_with_previous(anchors, _step_hash))


def step_similarity(left: Column, right: Column) -> Column:
    """``likeness`` from ``steps`` that were computed before."""
    shared = F.size(F.array_intersect(left, right))
    return let(shared, lambda both: both / (F.size(left) + F.size(right) - both))


def matching_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """For each distinct match of ``likeness``, a ``left`` and a ``right`` position, in order."""

    def tagged(anchors: ColumnOrName, side: int) -> Column:
        def tag(previous: Column, anchor: Column) -> Column:
            step = _step_hash(previous, anchor)
            position = anchor["position"]
            return F.struct(
                step.alias("step"), F.lit(side).alias("side"), position.alias("at")
            )

        return _zip_with_previous(anchors, tag)

    def pair(previous: Column, entry: Column) -> Column:
        matched = (previous["step"] == entry["step"]) & (
            previous["side"] < entry["side"]
        )
        return F.when(
            matched, F.struct(previous["at"].alias("left"), entry["at"].alias("right"))
        )

    merged = F.sort_array(F.concat(tagged(left, 0), tagged(right, 1)))
    return F.sort_array(F.array_compact(_zip_with_previous(merged, pair)))


def _closed_syncmer_positions(points: Column, k: int, s: int) -> Column:
    """The positions of the closed syncmers among some code points.

    The hashes of the s-mers are cut into tiles of (k - s) / 2. A k-mer then runs from an index in
    one tile over the whole next tile to the same index in a third. The least hash of that middle
    tile rules out most k-mers with one comparison.
    """
    width = (k - s) // 2
    places = F.lit(list(range(width)))
    offsets = F.lit([place * BYTES_PER_POINT + 1 for place in range(width)])

    def hashes(piece: Column) -> Column:
        return F.transform(
            offsets, lambda at: F.crc32(F.substring(piece, at, s * BYTES_PER_POINT))
        )

    def closed_between(head: Column, middle: Column, tail: Column) -> Column:
        def is_closed(at: Column) -> Column:
            edge = F.least(head[at], tail[at])
            beats_middle = (head[at] <= middle) | (tail[at] <= middle)
            beats_rest = F.forall(
                places, lambda i: edge <= F.when(i < at, tail).otherwise(head)[i]
            )
            return beats_middle & beats_rest

        return F.filter(places, is_closed)

    def closed_from(tiles: Column, head: Column, number: Column) -> Column:
        middle = F.array(F.array_min(tiles[number + 1]))
        tail = F.array(tiles[number + 2])
        found = F.zip_with(
            middle, tail, lambda low, last: closed_between(head, low, last)
        )[0]
        return F.transform(found, lambda at: number * width + at)

    def closed(tiles: Column) -> Column:
        heads = F.slice(tiles, 1, F.size(tiles) - 2)
        return F.flatten(
            F.transform(heads, lambda head, number: closed_from(tiles, head, number))
        )

    def search(bound: Column) -> Column:
        starts = index_range(_count_code_points(bound) - s + 1, width)
        pieces = F.transform(
            starts, lambda start: slice_code_points(bound, start, width + s - 1)
        )
        found = let(F.transform(pieces, hashes), closed)
        return let(
            _count_code_points(bound) - k,
            lambda last: F.filter(found, lambda at: at <= last),
        )

    return let(points, search)


def _count_code_points(points: Column) -> Column:
    return (F.length(points) / BYTES_PER_POINT).cast("int")


def _step_hash(previous: Column, anchor: Column) -> Column:
    return F.xxhash64(
        previous["hash"], anchor["position"] - previous["position"], anchor["hash"]
    )


def _zip_with_previous(
    array: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> Column:
    """``combine`` of the element before each one, null for the first, and that one."""
    return let(
        to_column(array),
        lambda bound: F.transform(bound, lambda x, i: combine(F.get(bound, i - 1), x)),
    )
