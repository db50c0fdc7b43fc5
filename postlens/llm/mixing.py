"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document then has an expected
number of copies, the same for all documents of its source; its whole part is
taken for sure and its fraction must be rounded to 0 or 1. Pivotal rounding pairs
two open documents and moves word mass between them at random until one of them
is decided. Each step keeps the total number of words and every document's
expected share, so a source ends within one document of its target, and small documents
make up for a large one that is decided last.

Pairing runs inside groups of bounded size, each of which leaves at most one
document open; the open ones meet in further rounds, a reduction tree whose depth
grows with the logarithm of the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shared import stored, words_of

#: Documents that one task rounds together.
GROUP_ROWS = 4096
_SCHEMA = "row_id long, doc_id long, source string, part long, size long, draw double, copies long, chance double"


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> dict[str | None, float]:
    """Target words per source.

    Sources in code point order, null last, take the weights in turn and share the
    total of all sizes. No target exceeds ``most`` times its source; what is cut
    off goes to the others by weight until none is above. Empty sources get 0.
    """
    sizes = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    open_ = {s: weights[i % len(weights)] for i, (s, _) in enumerate(sizes)}
    size, targets = dict(sizes), {}
    left = float(sum(size.values()))
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * share >= most * size[s]]
        if not full:
            return targets | {s: w * share for s, w in open_.items()}
        for s in full:
            targets[s] = float(most * size[s])
            left -= targets[s]
            del open_[s]
    return targets


def round_pairs(group: pa.Table, last: bool) -> pa.Table:
    """Decide all documents of a group but one; with ``last``, that one too.

    The last one may be large, so smaller documents then make good what it adds or takes away.
    """
    size, row_id, draw = (group[c].to_numpy() for c in ("size", "row_id", "draw"))
    order = np.lexsort((-row_id, -size))
    size, draw, given = size[order].tolist(), draw[order].tolist(), group["chance"].to_numpy()[order].tolist()
    chance, held = given.copy(), None
    for i in range(len(size)):
        if not 0 < chance[i] < 1:
            continue
        if held is None:
            held = i
            continue
        a, b = held, i
        up = min((1 - chance[a]) * size[a], chance[b] * size[b])
        down = min(chance[a] * size[a], (1 - chance[b]) * size[b])
        moved = up if draw[b] * (up + down) < down else -down
        decided_a = moved == (1 - chance[a]) * size[a] or -moved == chance[a] * size[a]
        chance[a], chance[b] = chance[a] + moved / size[a], chance[b] - moved / size[b]
        done, held = (a, b) if decided_a else (b, a)
        chance[done] = float(round(chance[done]))
        if not 1e-9 < chance[held] < 1 - 1e-9:
            chance[held], held = float(round(chance[held])), None
    if last and held is not None:
        chance[held] = float(draw[held] * 2**20 % 1 < chance[held])
    if last:
        _make_good(size, given, chance)
    decided = np.zeros(len(order))
    decided[order] = chance
    return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(decided))


def _make_good(size: list[int], given: list[float], chance: list[float]) -> None:
    """Turn decisions that smaller documents could not balance, from the largest document down."""
    open_ = [i for i, before in enumerate(given) if 0 < before < 1]
    owed = sum(given[i] * size[i] for i in open_)
    smaller = sum(size[i] for i in open_)
    for i in open_:
        smaller -= size[i]
        miss = [max(-left, left - smaller, 0) for left in (owed, owed - size[i])]
        if miss[int(chance[i])] > miss[1 - int(chance[i])]:
            chance[i] = 1 - chance[i]
        owed -= chance[i] * size[i]


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``(doc_id, size, source_size, target, copies, taken)``.

    ``size`` counts words, ``taken`` is ``copies * size``. Null texts and texts
    without words have size 0 and no copies. Random draws depend on the seed and
    the row's id and size alone, so reruns agree; rows with equal ids are
    separate documents. The number of sources must fit the driver.
    """
    sized = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"), F.size(words_of(F.col(text_col))).cast("long").alias("size")
    )
    sized = stored(sized, "document-sizes")
    totals = [(r.source, r.n, r.rows) for r in sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()]
    targets = source_targets([(s, n) for s, n, _ in totals], weights, most)
    plan = sized.sparkSession.createDataFrame(
        [(s, n, targets[s], targets[s] / n if n else 0.0, -(-rows // GROUP_ROWS)) for s, n, rows in totals],
        "source string, source_size long, target double, rate double, parts long",
    )
    row_id = F.xxhash64(F.lit(seed), "doc_id", "size")
    planned = sized.join(F.broadcast(plan), sized.source.eqNullSafe(plan.source)).drop(plan.source)
    whole = F.when(F.col("size") > 0, F.floor(F.col("rate") + 1e-12)).otherwise(0)
    state = planned.select(
        row_id.alias("row_id"),
        "doc_id",
        "source",
        F.pmod(F.xxhash64(F.lit("part"), row_id), F.col("parts")).alias("part"),
        "size",
        (F.pmod(F.xxhash64(F.lit("draw"), row_id), F.lit(2**40)) / 2**40).alias("draw"),
        whole.cast("long").alias("copies"),
        F.when(F.col("size") > 0, F.greatest(F.col("rate") - whole, F.lit(0.0))).otherwise(0.0).alias("chance"),
    )
    decided, parts = [], max((-(-rows // GROUP_ROWS) for *_, rows in totals), default=1)
    while True:
        last = parts <= 1

        def decide(group: pa.Table) -> pa.Table:
            return round_pairs(group, last)  # pickled before the next round changes it

        state = stored(state.groupBy("source", "part").applyInArrow(decide, _SCHEMA), "rounded")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(state.where(~is_open))
        if last:
            break
        parts = -(-parts // GROUP_ROWS)
        state = state.where(is_open).withColumn("part", F.floor(F.col("part") / GROUP_ROWS).cast("long"))
    result = decided[0]
    for more in decided[1:]:
        result = result.union(more)
    copies = (F.col("copies") + F.col("chance").cast("long")).alias("copies")
    return result.join(F.broadcast(plan), result.source.eqNullSafe(plan.source)).select(
        "doc_id", "size", "source_size", "target", copies, (copies * F.col("size")).alias("taken")
    )
