"""Adds up the pairs of videos that users share, for the videos of one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# pairs held at once; a video with more viewers' videos than that is added up in steps
PAIRS_AT_ONCE = 1_000_000
_PRIME = 1_000_003

EDGES = "item_id bigint, neighbor_id bigint, weight bigint, first_user bigint, first_pos bigint"


def part_of(item: Column, parts: int) -> Column:
    """The part, from 0, in which a video's edges are added up."""
    return F.pmod(F.pmod(item, F.lit(_PRIME)), F.lit(parts)).cast("int")


def _add_up(video, neighbor, weight, place, names: int):
    """One row per (video, neighbor), in this order, with summed weight and earliest place."""
    key = video.astype(np.int64) * names + neighbor
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    key = key[starts]
    return key // names, key % names, np.add.reduceat(weight[order], starts), np.minimum.reduceat(place[order], starts)


def _heaviest(edges, size: int):
    """The ``size`` heaviest edges of each video, ties to the earliest place."""
    video, _, weight, place = edges
    starts = np.flatnonzero(np.diff(video, prepend=-1))
    counts = np.diff(starts, append=len(video))
    lightness, since = weight.max() - weight, place - place.min()
    spans = len(starts), int(lightness.max()) + 1, int(since.max()) + 1
    if spans[0] * spans[1] * spans[2] < 2**63:
        # one number per edge sorts ten times as fast as three columns
        order = np.argsort((np.repeat(np.arange(len(starts)), counts) * spans[1] + lightness) * spans[2] + since)
    else:
        order = np.lexsort((since, lightness, video))
    kept = order[np.arange(len(order)) - np.repeat(starts, counts) < size]
    return [column[kept] for column in edges]


def edges_of_part(parts: int, size: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's edges from the whole video lists of all users who watched one of its videos.

    Lists come in chunks: part, user_id, chunk, and per video, in the order met, ``items``,
    ``counts`` (views) and ``again`` (videos met up to its second view, or 0).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        part = batches[0].column("part")[0].as_py()

        def flat(name):
            return pa.chunked_array([b.column(name).flatten() for b in batches])

        user, chunk = (np.concatenate([b.column(name).to_numpy() for b in batches]) for name in ("user_id", "chunk"))
        lengths = np.concatenate([np.diff(b.column("items").offsets.to_numpy()) for b in batches]).astype(np.int64)
        coded = flat("items").dictionary_encode().combine_chunks()
        names, video, count, again = coded.dictionary.to_numpy(), coded.indices.to_numpy(), flat("counts").to_numpy(), flat("again").to_numpy()
        del batches, coded

        # users in ascending order, each with one whole list from ``start`` on
        rows = np.lexsort((chunk, user))
        begins = (np.cumsum(lengths) - lengths)[rows]
        user, lengths = user[rows], lengths[rows]
        ends = np.cumsum(lengths)
        moved = np.repeat(begins - (ends - lengths), lengths) + np.arange(ends[-1])
        video, count, again = video[moved], count[moved], again[moved]
        del moved
        opens = np.flatnonzero(np.concatenate([[True], user[1:] != user[:-1]]))
        user, start = user[opens], (ends - lengths)[opens]
        length = np.diff(start, append=ends[-1])
        owner = np.repeat(np.arange(len(user), dtype=np.int32), length)

        own = np.flatnonzero((names % _PRIME % parts == part)[video])
        own = own[np.argsort(video[own], kind="stable")]
        pairs = np.cumsum(length[owner[own]])

        def batch(edges):
            if size is not None:
                edges = _heaviest(edges, size)
            item, neighbor, weight, place = edges
            who = owner[place >> 1]
            columns = [names[item], names[neighbor], weight, user[who], place - 2 * start[who]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], EDGES.replace(" bigint", "").split(", "))

        done, unfinished = 0, None
        while done < len(own):
            before = pairs[done - 1] if done else 0
            upto = max(int(np.searchsorted(pairs, before + PAIRS_AT_ONCE, "right")), done + 1)
            mine = own[done:upto]
            sizes = length[owner[mine]]
            left = np.repeat(mine, sizes)
            right = np.arange(len(left)) + np.repeat(start[owner[mine]] - (np.cumsum(sizes) - sizes), sizes)
            # a video is its own neighbour only if watched again, met between the videos around its second view
            itself = left == right
            weight = count[left].astype(np.int64) * (count[right] - itself)
            place = np.where(itself, 2 * (start[owner[left]] + again[left]) - 1, 2 * right)
            kept = weight > 0
            found = [video[left][kept], video[right][kept], weight[kept], place[kept]]
            if unfinished:
                found = [np.concatenate(c) for c in zip(unfinished, found)]
            done, unfinished = upto, None
            if not len(found[0]):
                continue
            edges = _add_up(*found, len(names))
            if done < len(own):
                # the next step may go on with the same video
                cut = np.searchsorted(edges[0], video[own[done]])
                unfinished, edges = [c[cut:] for c in edges], [c[:cut] for c in edges]
            if len(edges[0]):
                yield batch(edges)

    return run
