"""Hard-negative mining: exact scores of chosen rows against all others.

Components are scaled and floored to whole numbers, so every score is exact.
Several candidates share one wide number: each of their components, raised to
be positive, has a field of its own in it.  One product with an anchor's
component then serves all of them, and the fields of the summed products hold
each candidate's score.  The wide numbers stay below 2**53, where doubles are
exact, so a plain matrix product computes them.

The work is a grid.  Rows are dealt into cells and anchors into blocks, both of
bounded size, and each pair of a cell and a block is one group.  Only the best
few of each group move on.  A first pass finds each anchor's positives among
rows of its own label, a second one the negatives for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace

#: Rows in a cell and anchors in a block, about.
CELL_ROWS = 1 << 17
#: Fewer rows than this are not worth a cell of their own.
LEAST_ROWS = 1 << 12
#: Scores held at once.
SCORES = 1 << 23
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of two integer matrices, exactly.

    ``fields`` rows are packed into one number.  Where even a single product
    could outgrow a double, integers are multiplied instead.
    """
    shift = int(np.abs(rows).max(initial=0))
    reach = 2 * shift * int(np.abs(anchors).sum(axis=1).max(initial=0))
    width = reach.bit_length() + 1
    fields = EXACT_BITS // width
    if not fields:
        if reach >= 1 << 64:
            raise OverflowError("a score could exceed 64 bits; use a smaller scale")
        return anchors @ rows.T
    count = -(-len(rows) // fields)
    raised = np.zeros((fields * count, rows.shape[1] + 1))
    raised[:len(rows), :-1] = rows + shift
    raised[:, -1] = 1 << (width - 1)  # keeps every field positive
    packed = sum(part * float(1 << (width * i)) for i, part in enumerate(np.split(raised, fields)))
    wide = (np.column_stack([anchors, np.ones(len(anchors))]) @ packed.T).astype(np.int64)
    scores = np.concatenate([(wide >> (width * i)) & ((1 << width) - 1) for i in range(fields)], axis=1)
    return scores[:, :len(rows)] - ((1 << (width - 1)) + shift * anchors.sum(axis=1))[:, None]


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:n]]


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(table), -1).astype(np.int64)


def _scored(left: pa.Table, right: pa.Table):
    """(anchor number, its scores with all rows), a few anchors at a time."""
    if not len(left) or not len(right):
        return
    anchors, rows = _matrix(left), _matrix(right)
    step = max(1, SCORES // max(1, len(rows)))
    for begin in range(0, len(anchors), step):
        yield from enumerate(packed_products(anchors[begin:begin + step], rows), begin)


def _find_positives(n: int, types: pa.Schema):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {name: [] for name in types.names}
        for label in left.column("label").unique():
            own = [table.filter(pc.equal(table.column("label"), label)) for table in (left, right)]
            anchors, ids = own[0].column("id").to_numpy(), own[1].column("id").to_numpy()
            for i, scores in _scored(*own):
                best = _best(scores, ids, n + 1)
                best = best[ids[best] != anchors[i]][:n]
                found["anchor_id"] += [anchors[i]] * len(best)
                found["positive_id"] += ids[best].tolist()
                found["positive_score"] += scores[best].tolist()
        return pa.table(found, types)
    return run


def _find_negatives(n: int, band: tuple[int, int], types: pa.Schema):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {name: [] for name in types.names}
        ids, labels = right.column("id").to_numpy(), right.column("label").to_numpy()
        names, own = left.column("id").to_numpy(), left.column("label").to_numpy()
        positives = left.column("positives").to_pylist()
        for i, scores in _scored(left, right):
            limits = [(-(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in positives[i]]
            # All positives' negatives are among the rows below the highest
            # limit and not below the n-th that every positive allows
            rows = np.flatnonzero((scores <= max(high for _, high in limits)) & (labels != own[i]))
            below = scores[rows][scores[rows] <= min(high for _, high in limits)]
            if len(below) > n:
                rows = rows[scores[rows] >= np.partition(below, len(below) - n)[len(below) - n]]
            for positive, (low, high) in zip(positives[i], limits):
                allowed = rows[(scores[rows] >= low) & (scores[rows] <= high)]
                best = allowed[_best(scores[allowed], ids[allowed], n)]
                found["anchor_id"] += [names[i]] * len(best)
                found["positive_id"] += [positive["id"]] * len(best)
                found["positive_score"] += [positive["score"]] * len(best)
                found["negative_id"] += ids[best].tolist()
                found["negative_score"] += scores[best].tolist()
        return pa.table(found, types)
    return run


def _grid(anchors: DataFrame, rows: DataFrame, blocks: int, cells: int):
    """Every row beside every anchor of equally long vectors, in bounded groups."""
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = [F.size("vector"), "block", "cell"]
    left = anchors.withColumn("block", part(blocks)).withColumn("cell", all_of(cells))
    right = rows.withColumn("cell", part(cells)).withColumn("block", all_of(blocks))
    return left.groupBy(*key).cogroup(right.groupBy(*key))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``anchors`` is a condition on the columns of ``vectors``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores.  A positive's negatives are the ``negatives`` rows of other labels
    with the highest scores among those from ``band[0]`` to ``band[1]`` percent
    of the positive's own score.  Ties go to the smaller id.

    Ids and labels are whole numbers.  Rows with a null id, label or vector or
    a component that is null or not finite take no part.  Of rows that share an
    id, the smallest by label and vector counts.  Vectors of different lengths
    never meet.  An anchor without positives, or a positive without negatives,
    gives no rows.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "hard-negatives")
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    given = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("label"),
                           F.col(f"`{vector_col}`").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("bigint")))
    rows = work.keep(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    spread = min(spark.sparkContext.defaultParallelism, counts["rows"] // LEAST_ROWS)
    blocks, cells = -(-counts["anchors"] // CELL_ROWS) or 1, max(1, spread, -(-counts["rows"] // CELL_ROWS))
    chosen, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    integers = lambda *names: pa.schema([(name, pa.int64()) for name in names])
    ddl = lambda types: ", ".join(f"{name} bigint" for name in types.names)
    types = integers("anchor_id", "positive_id", "positive_score")
    near = _grid(chosen, rows, blocks, cells).applyInArrow(_find_positives(positives, types), ddl(types))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    with_positives = work.keep(chosen.join(lists, "id"))

    types = integers("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    found = _grid(with_positives, rows, blocks, cells).applyInArrow(_find_negatives(negatives, band, types), ddl(types))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
