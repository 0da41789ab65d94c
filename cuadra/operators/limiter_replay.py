"""The application's rate limiter replayed over a log, with busy addresses spread over tasks.

The limiter's state at a request that opens a counting window depends on nothing
before it. From each request one can therefore tell when the next window could
open at the earliest, had this one opened a window: the replay is a chain of such
jumps. It runs in three steps:

1. Requests are cut into time chunks, each with the requests that its last window and
   block can reach. For every request at which the chain may enter a chunk, the chunk
   gives the time from which the next chunk is entered. Chains soon meet, so
   this takes few rows.
2. These rows, in order, lead each address's one true chain from chunk to chunk.
3. Chunks in which the limit can be exceeded follow their jumps from there and
   return the blocks.

Addresses that never come near a limit are left out before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value

RULES = ["limit", "window_us", "block_us"]


def near_limit(requests: DataFrame) -> DataFrame:
    """Requests of those addresses that may exceed their limit.

    A window touches two spans of its own length on a fixed grid, so one of them
    holds more than half the limit.
    """
    spans = requests.groupBy("who", "limit", F.floor(F.col("ts_us") / F.col("window_us"))).count()
    return requests.join(spans.where("2 * count > limit").select("who").distinct(), "who", "left_semi")


def in_chunks(requests: DataFrame, chunk_us: int) -> DataFrame:
    """Each request in its own chunk, and in earlier ones whose last window or block can reach it."""
    reach = F.col("ts_us") - F.col("window_us") - F.col("block_us")
    return requests.withColumn("chunk", F.explode(F.sequence(F.floor(reach / chunk_us), F.floor(F.col("ts_us") / chunk_us))))


def whole_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, without a chunk being cut between two frames."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if rows.empty:
            continue
        key = lambda df, i: (df["who"].iloc[i], df["chunk"].iloc[i])
        who, chunk = key(rows, -1)
        cut = len(rows) - int(((rows["who"] == who) & (rows["chunk"] == chunk)).sum())
        if held and (cut or key(held[-1], -1) != (who, chunk)):
            yield pd.concat([*held, rows.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield rows.iloc[:cut].reset_index(drop=True)
        held.append(rows.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


class Jumps:
    """For each request of some chunks: the jump to the next window, had it opened one.

    The chunks lie one after another on one time line (``at``), too far apart for a
    window or block to reach from one to the next.
    """

    def __init__(self, rows: pd.DataFrame, chunk_us: int) -> None:
        who, chunk, t = rows["who"].to_numpy(), rows["chunk"].to_numpy(), rows["ts_us"].to_numpy()
        self.limit, self.window, self.block = (rows[c].to_numpy() for c in RULES)
        new = np.r_[True, (who[1:] != who[:-1]) | (chunk[1:] != chunk[:-1])]
        self.first, self.group = np.flatnonzero(new), np.cumsum(new) - 1
        length = chunk_us + 2 * int((self.window + self.block).max()) + 2
        self.shift = self.group * length - chunk * chunk_us  # from times to the line
        self.at, self.end = t + self.shift, self.group * length + chunk_us
        self.own = self.at < self.end

        place = np.arange(len(t))
        last = np.minimum(place + self.limit, len(t) - 1)
        self.exceeds = (place + self.limit < len(t)) & (self.at[last] - self.at <= self.window)
        self.until = self.at + self.window + 1
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # opening request, blocked request, first one after the block
        opened, blocked = np.flatnonzero(self.exceeds), last[self.exceeds]
        while len(opened):
            over = self.at[blocked] + self.block[opened]
            after = np.searchsorted(self.at, over)
            self.blocks.append((opened, blocked, after))
            self.until[opened] = np.maximum(self.until[opened], over)
            # A block may end within the window; the count goes on, and the next request is blocked again.
            again = (after < len(t)) & (self.at[np.minimum(after, len(t) - 1)] - self.at[opened] <= self.window[opened])
            opened, blocked = opened[again], after[again]
        following = np.minimum(np.searchsorted(self.at, self.until), len(t) - 1)
        inside = (following > place) & (self.group[following] == self.group) & self.own[following]
        self.next = np.where(inside, following, place)  # itself where the chain leaves the chunk

    def exits(self) -> np.ndarray:
        """The time from which a later chunk is entered, for a chain through each request."""
        last = self.next
        while (last != last[last]).any():
            last = last[last]
        return self.until[last] - self.shift[last]


def chunk_exits(chunk_us: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_chunks(batches):
            jumps = Jumps(rows, chunk_us)
            exits = jumps.exits()
            busy = np.logical_or.reduceat(jumps.exceeds & jumps.own, jumps.first)[jumps.group]
            # The first own request beyond the reach of earlier chunks is the last that can be entered at.
            before = np.r_[0, jumps.at[:-1]] - (jumps.end - chunk_us)
            starts = np.isin(np.arange(len(rows)), jumps.first)
            open_ = jumps.own & (starts | (before < jumps.window + jumps.block))
            some = rows.loc[open_, ["who", "chunk", "ts_us"]].assign(leaves=exits[open_], busy=busy[open_])
            runs = (some[["who", "chunk", "leaves"]] != some[["who", "chunk", "leaves"]].shift(-1)).any(axis=1)
            yield some[runs]

    return run


def true_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The time from which each address's chain enters its chunks; only chunks in which a limit can be exceeded."""
    who, enters = None, 0
    for rows in batches:
        out = []
        for own, chunk, ts, leaves, busy in zip(*(rows[c].tolist() for c in ("who", "chunk", "ts_us", "leaves", "busy"))):
            if own != who:
                who, enters = own, -(1 << 62)
            if enters <= ts:
                if busy:
                    out.append((own, chunk, enters))
                enters = leaves
        yield pd.DataFrame(out, columns=["who", "chunk", "enters"]).astype({"chunk": "int64", "enters": "int64"})


def chunk_blocks(chunk_us: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_chunks(batches):
            jumps = Jumps(rows, chunk_us)
            on_chain = np.zeros(len(rows), bool)
            ready = jumps.own & (rows["ts_us"].to_numpy() >= rows["enters"].to_numpy())
            places = np.flatnonzero(ready)
            places = places[np.unique(jumps.group[places], return_index=True)[1]]
            while len(places):
                on_chain[places] = True
                places = jumps.next[places][jumps.next[places] != places]
            for opened, blocked, after in jumps.blocks:
                kept = on_chain[opened]
                blocked, after = blocked[kept], after[kept]
                at = rows["ts_us"].to_numpy()[blocked]
                yield pd.DataFrame({"who": rows["who"].to_numpy()[blocked], "blocked_us": at, "until_us": at + jumps.block[blocked], "n_rejected": after - blocked})

    return run


def limiter_blocks(requests: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Blocks that the limiter imposes: class, client_ip, blocked_at, blocked_until, n_rejected.

    ``requests`` has class, client_ip, ts, limit, window_s and block_s, one row for
    each request. Requests without an address count as one address's; those without a
    time take no part. A task holds one address's requests of one chunk at a time.
    """
    chunk_us, us = chunk_s * 1_000_000, lambda c: (F.col(c).cast("bigint") * 1_000_000)
    rows = requests.where("ts is not null").select(
        F.concat_ws("=", "class", "client_ip").alias("who"), F.unix_micros("ts").alias("ts_us"),
        F.col("limit").cast("bigint").alias("limit"), us("window_s").alias("window_us"), us("block_s").alias("block_us"))
    chunks = in_chunks(near_limit(rows), chunk_us).repartition("who", "chunk")
    order = ["who", "chunk", "ts_us"]
    exits = chunks.sortWithinPartitions(*order).mapInPandas(chunk_exits(chunk_us), "who string, chunk bigint, ts_us bigint, leaves bigint, busy boolean")
    entries = exits.repartition("who").sortWithinPartitions(*order).mapInPandas(true_entries, "who string, chunk bigint, enters bigint")
    entered = chunks.join(entries, ["who", "chunk"]).sortWithinPartitions(*order)
    blocks = entered.mapInPandas(chunk_blocks(chunk_us), "who string, blocked_us bigint, until_us bigint, n_rejected bigint")
    sign = F.instr("who", "=")
    return blocks.select(
        F.substring_index("who", "=", 1).alias("class"), F.when(sign > 0, F.substr("who", sign + 1)).alias("client_ip"),
        F.timestamp_micros("blocked_us").alias("blocked_at"), F.timestamp_micros("until_us").alias("blocked_until"), "n_rejected")


ship_by_value(__name__)
