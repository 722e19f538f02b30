"""Comparing the members of groups of any size, in tiles of bounded size.

In each group some members ask and all answer. Both sides are dealt into slices,
and every pair of slices is a tile that one task goes through. So each asking
member meets every other member of its group exactly once, no group is held
by one task, and no table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 2048
# So many pairs are compared at once.
PAIRS = 1 << 17
_TILE = ["bucket", "ask_slice", "answer_slice"]


def tiles(members: DataFrame, details: DataFrame) -> DataFrame:
    """Rows of all tiles, each tile's together and with the answering members first.

    ``members`` has ``bucket``, ``id`` and ``asks``; ``details`` has further columns of each ``id``. A member that asks
    is in its tiles twice, once with ``asking``. Groups without a pair to compare are left out.
    """
    sizes = members.groupBy("bucket").agg(F.count_if("asks").alias("n_ask"), F.count("*").alias("n_answer")).where("n_ask > 0 AND n_answer > 1")
    both = members.join(sizes, "bucket").withColumn("asking", F.explode(F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    slices = {x: F.ceil(F.col(x) / SLICE) for x in ("n_ask", "n_answer")}
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asking"), slices["n_ask"]).otherwise(slices["n_answer"]))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("asking"), slices["n_answer"]).otherwise(slices["n_ask"]) - 1))
    dealt = both.select("bucket", "id", "asks", "asking", own.alias("own"), every.alias("other"))
    own_if = lambda flag: F.when(F.col("asking") == flag, F.col("own")).otherwise(F.col("other"))
    dealt = dealt.select("bucket", own_if(True).alias("ask_slice"), own_if(False).alias("answer_slice"), "id", "asks", "asking")
    return dealt.join(details, "id").repartition(*_TILE).sortWithinPartitions(*_TILE, "asking")


def meetings(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Whole tiles from batches of ``tiles``: their rows, and positions of asking rows beside those of the rows they meet."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cut = _first_rows(rows)[-1]  # the last tile can go on in the next batch
        rest = rows.iloc[cut:]
        if cut:
            yield rows.iloc[:cut], _pairs(rows.iloc[:cut])
    if rest is not None and len(rest):
        rest = rest.reset_index(drop=True)
        yield rest, _pairs(rest)


def _first_rows(rows: pd.DataFrame) -> np.ndarray:
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in _TILE:
        column = rows[name].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    starts = _first_rows(rows)
    asking, ids = rows["asking"].to_numpy(), rows["id"].to_numpy()
    answers = np.add.reduceat(~asking, starts)
    who = np.flatnonzero(asking)
    tile = np.searchsorted(starts, who, "right") - 1
    ends = np.cumsum(answers[tile])
    first = 0
    while first < len(who):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        n = answers[tile[first:last]]
        a = np.repeat(who[first:last], n)
        b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[tile[first:last]], n)
        others = ids[a] != ids[b]
        yield a[others], b[others]
        first = last
