"""Latent-factor scoring: validity, dot-product scores and per-user top-k over all items.

score = user factors . item factors + user bias + item bias. The dot product is summed
left to right in every code path (Spark expression and the blocked numpy product), so
scores agree to the last bit and ties break the same way everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tunesift.config import FACTOR_RANK
from tunesift.operators.ranking import global_rank

# Users and items per block of the blocked product: a block pair is one small matrix product.
BLOCK_SIZE = 2048
# Rows of each side that one task holds where a block pair returns only counts.
GROUP_SIZE = 32768


def is_valid(factors: Column, bias: Column, rank: int = FACTOR_RANK) -> Column:
    """Exactly ``rank`` elements, none null or NaN, and a bias that is neither null nor NaN."""
    ok_vec = (F.coalesce(F.size(factors), F.lit(-1)) == rank) & ~F.exists(
        factors, lambda x: x.isNull() | F.isnan(x))
    return F.coalesce(ok_vec & bias.isNotNull() & ~F.isnan(bias), F.lit(False))


def valid_rows(factors: DataFrame, rank: int = FACTOR_RANK) -> DataFrame:
    return factors.where(is_valid(F.col("factors"), F.col("bias"), rank))


def dot(u: Column, v: Column) -> Column:
    """Left-to-right sum of element products."""
    return F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def score(u: Column, u_bias: Column, v: Column, v_bias: Column) -> Column:
    return dot(u, v) + u_bias + v_bias


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Adds ``score`` to (user_id, song_mid, ...) rows; null when either side is not valid."""
    users = valid_rows(user_factors).select("user_id", F.col("factors").alias("_uf"),
                                            F.col("bias").alias("_ub"))
    items = valid_rows(item_factors).select("song_mid", F.col("factors").alias("_if"),
                                            F.col("bias").alias("_ib"))
    return (pairs.join(users, "user_id", "left").join(items, "song_mid", "left")
            .withColumn("score", score(F.col("_uf"), F.col("_ub"), F.col("_if"), F.col("_ib")))
            .drop("_uf", "_ub", "_if", "_ib"))


def _paired_blocks(users: DataFrame, items: DataFrame, block_size: int) -> PandasCogroupedOps:
    """Users and items hashed into blocks, each block of users paired with each of items."""
    nu = max(1, math.ceil(users.count() / block_size))
    ni = max(1, math.ceil(items.count() / block_size))
    u = (users.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(nu)).cast("int"))
         .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(ni - 1)))))
    it = (items.withColumn("ib", F.pmod(F.xxhash64("song_mid"), F.lit(ni)).cast("int"))
          .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(nu - 1)))))
    tasks = min(nu * ni, 4096)  # small inputs with much work: they must not be put together
    return (u.repartition(tasks, "ub", "ib").groupBy("ub", "ib")
            .cogroup(it.repartition(tasks, "ub", "ib").groupBy("ub", "ib")))


def _block_scores(users: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """Scores of every user and item of two blocks, summed in the order that ``score`` uses."""
    U = np.stack(users["factors"].to_numpy()).astype(float)
    V = np.stack(items["factors"].to_numpy()).astype(float)
    S = np.zeros((len(U), len(V)))
    for d in range(U.shape[1]):
        S += U[:, d:d + 1] * V[None, :, d]
    S += users["bias"].to_numpy(float)[:, None]
    S += items["bias"].to_numpy(float)[None, :]
    return S


def _blocks_by_reach(users: DataFrame, items: DataFrame, block_size: int) -> tuple[float, DataFrame, DataFrame]:
    """Items in blocks of ``block_size`` by how high a typical user could score them.

    No score beats user length x item length + biases. Returns the mean length of users; the items with their block;
    and for each block the highest reach of that typical user and the range of item lengths.
    """
    length = F.sqrt(dot(F.col("factors"), F.col("factors")))
    typical = users.agg(F.avg(length)).first()[0] or 0.0
    reach = items.withColumn("_length", length).withColumn("_reach", F.col("_length") * typical + F.col("bias"))
    ranked = global_rank(reach, [F.desc("_reach"), F.asc("song_mid")], "_place")
    ranked = ranked.withColumn("block", F.floor((F.col("_place") - 1) / block_size).cast("int"))
    bounds = ranked.groupBy("block").agg(F.max("_reach").alias("reach"), F.min("_length").alias("shortest"),
                                         F.max("_length").alias("longest"))
    return typical, ranked.drop("_length", "_reach", "_place"), bounds


def blocks_in_reach(users: DataFrame, least: DataFrame, bounds: DataFrame, typical: float) -> DataFrame:
    """``users`` once for each block after the first that can hold one of their best items.

    ``least`` has user_id and the score to reach, null for users who have fewer items than they need. A user longer
    than the typical one gains at most the surplus times the longest item, a shorter one loses at least the shortfall
    times the shortest. ``bounds`` has one row for each block.
    """
    surplus = F.sqrt(dot(F.col("factors"), F.col("factors"))) - typical
    highest = F.col("reach") + F.col("_bias") + surplus * F.when(surplus > 0, F.col("longest")).otherwise(F.col("shortest"))
    slack = (F.abs(highest) + 1) * 1e-9  # for rounding
    return (users.withColumn("_bias", F.col("bias")).join(least, "user_id")
            .join(F.broadcast(bounds.where("block > 0")), F.col("least").isNull() | (highest + slack >= F.col("least")))
            .select(*users.columns, "block"))


def _first_of_rows(scores: np.ndarray, ks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``ks`` highest scores in descending order, earlier columns first among equals.

    Only scores that reach the row's k-th are sorted."""
    most = max(1, int(ks.max()))
    least = np.full(len(scores), -np.inf)
    if most < scores.shape[1]:
        least = -np.partition(-scores, most - 1, axis=1)[:, most - 1]
    row, column = np.nonzero(~(scores < least[:, None]))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < ks[row]
    return row[kept], column[kept]


def _best_of_block(tie_cols: list[str], ascending: list[bool]):
    """A function of a block of users and one of items: each user's best ``k`` items with their scores."""
    extra = [c for c in tie_cols if c != "song_mid"]

    def block_top(udf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if udf.empty or idf.empty:
            return pd.DataFrame({c: [] for c in ["user_id", "song_mid", "score", *extra]}, dtype=object)
        idf = idf.sort_values(tie_cols, ascending=ascending, na_position="last", kind="stable")
        S = _block_scores(udf, idf)
        ri, ci = _first_of_rows(S, udf["k"].to_numpy())
        out = pd.DataFrame({"user_id": udf["user_id"].to_numpy()[ri],
                            "song_mid": idf["song_mid"].to_numpy()[ci],
                            "score": S[ri, ci]})
        for c in extra:
            out[c] = idf[c].to_numpy()[ci]
        return out

    return block_top


def top_items(users: DataFrame, items: DataFrame, tie_cols: Sequence[str],
              tie_ascending: Sequence[bool], k_col: str = "k",
              block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each user's first k items by score descending, then the tie columns.

    ``users``: user_id, factors, bias and a per-user ``k``; ``items``: song_mid, factors,
    bias and the tie columns. All users are scored against the block of items with the highest possible scores, one
    matrix product for each few thousand users. Their k-th score so far rules out most other blocks: only
    users whose bound for a block reaches it meet that block. The result is exact, and no group holds more than
    one block of each side, whatever the table sizes.
    """
    tie_cols = list(tie_cols)
    extra = [c for c in tie_cols if c != "song_mid"]
    # new column identities, as users and items may come from one table
    users = users.select("user_id", F.col("factors").alias("factors"), F.col("bias").alias("bias"),
                         F.col(k_col).cast("int").alias("k")).where("k > 0")
    typical, items, bounds = _blocks_by_reach(users, items.select("song_mid", "factors", "bias", *extra), block_size)
    tie_schema = {f.name: f.dataType.simpleString() for f in items.schema.fields}
    out_schema = ", ".join(["user_id long", "song_mid string", "score double"]
                           + [f"{c} {tie_schema[c]}" for c in extra])
    ascending = list(tie_ascending)
    block_top = _best_of_block(tie_cols, ascending)

    def best_of(pairs: DataFrame) -> DataFrame:
        """The best k of each user in each block that ``pairs`` gives for the user."""
        groups = pairs.groupBy("block").agg(F.ceil(F.count("*") / block_size).cast("int").alias("_groups"))
        u = pairs.join(F.broadcast(groups), "block").withColumn("part", F.pmod(F.xxhash64("user_id"), F.col("_groups")))
        it = (items.join(F.broadcast(groups), "block")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups").cast("long") - 1))))
        return (u.drop("_groups").groupBy("block", "part").cogroup(it.drop("_groups").groupBy("block", "part"))
                .applyInPandas(block_top, out_schema))

    first = best_of(users.withColumn("block", F.lit(0))).checkpoint()
    found = first.groupBy("user_id").agg(F.count("*").alias("_n"), F.min("score").alias("_score"))
    least = users.join(found, "user_id", "left").select(
        "user_id", F.when(F.col("_n") >= F.col("k"), F.col("_score")).alias("least"))
    others = best_of(blocks_in_reach(users, least, bounds, typical).checkpoint())
    order_cols = [F.col("score").desc()] + [
        (F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last())
        for c, a in zip(tie_cols, ascending)]
    w = Window.partitionBy("user_id").orderBy(*order_cols)
    ks = users.select("user_id", F.col("k").alias("_k"))
    return (first.unionByName(others).withColumn("rank", F.row_number().over(w))
            .join(ks, "user_id").where(F.col("rank") <= F.col("_k")).drop("_k"))


def items_ahead(users: DataFrame, items: DataFrame, block_size: int = BLOCK_SIZE,
                group_size: int = GROUP_SIZE) -> DataFrame:
    """(user_id, ahead): how many items rank before the user's own one.

    ``users``: user_id, factors, bias, ``own_mid`` and its ``own_score``. Items rank by score
    descending, then song_mid. Rows are copied once for each group of ``group_size`` on the other side; within
    a task they are scored ``block_size`` at a time. Each pair of groups returns one number per user.
    """
    def count_ahead(udf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if udf.empty or idf.empty:
            return pd.DataFrame({"user_id": [], "ahead": []})
        idf = idf.sort_values("song_mid")
        place = np.searchsorted(idf["song_mid"].to_numpy(str), udf["own_mid"].to_numpy(str))
        ahead = np.zeros(len(udf), np.int64)
        for u in range(0, len(udf), block_size):
            some = slice(u, u + block_size)
            own = udf["own_score"].to_numpy(float)[some, None]
            for i in range(0, len(idf), block_size):
                S = _block_scores(udf.iloc[some], idf.iloc[i:i + block_size])
                earlier = i + np.arange(S.shape[1])[None, :] < place[some, None]
                ahead[some] += ((S > own) | ((S == own) & earlier)).sum(axis=1)
        return pd.DataFrame({"user_id": udf["user_id"], "ahead": ahead})

    blocks = _paired_blocks(users.select("user_id", "factors", "bias", "own_mid", "own_score"),
                            items.select("song_mid", "factors", "bias"), group_size)
    return (blocks.applyInPandas(count_ahead, "user_id long, ahead long")
            .groupBy("user_id").agg(F.sum("ahead").alias("ahead")))


def _nearest(k: int, block_size: int):
    """A function of two groups of vectors at length one: the ``k`` items with the highest score for each user.

    A quick product at single precision rules out nearly all pairs. Only the rest is scored exactly."""
    def nearest(udf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "song_mid": [], "score": []}).astype({"song_mid": object})]
        if udf.empty or idf.empty:
            return found[0]
        idf = idf.sort_values("song_mid")
        U, V = np.stack(udf["factors"].to_numpy()), np.stack(idf["factors"].to_numpy())
        quick = V.astype(np.float32).T.copy()
        for u in range(0, len(U), block_size):
            some = U[u:u + block_size]
            least = np.full(len(some), -np.inf)
            row, item, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
            for i in range(0, len(V), block_size):
                S = some.astype(np.float32) @ quick[:, i:i + block_size]
                if i == 0 and S.shape[1] > k:
                    least = np.partition(S, -k, axis=1)[:, -k] - 1e-5
                r, c = np.divmod(np.flatnonzero(S >= (least - 1e-5).astype(np.float32)[:, None]), S.shape[1])
                exact = np.zeros(len(r))
                for d in range(U.shape[1]):
                    exact += some[r, d] * V[i + c, d]
                row, item, score = np.append(row, r), np.append(item, i + c), np.append(score, exact)
                order = np.lexsort((item, -score, row))
                row, item, score = row[order], item[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                last = rank == k - 1
                least[row[last]] = score[last]
                row, item, score = row[rank < k], item[rank < k], score[rank < k]
            found.append(pd.DataFrame({"user_id": udf["user_id"].to_numpy()[u + row],
                                       "song_mid": idf["song_mid"].to_numpy()[item], "score": score}))
        return pd.concat(found[1:])

    return nearest


def similar_items(items: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE, group_size: int = GROUP_SIZE) -> DataFrame:
    """(song_mid, rank, similar_mid, similarity): each item's k nearest others by cosine.

    Items without a direction (all factors zero) take no part. The search is exact: all vectors at length one are
    compared, ``block_size`` at a time. Rows are copied once for each group of ``group_size`` on the other side, and
    only k + 1 rows per item and group leave a task.
    """
    length = F.sqrt(dot(F.col("factors"), F.col("factors")))
    unit = (items.withColumn("_length", length).where("_length > 0")
            .select("song_mid", F.transform("factors", lambda x: x / F.col("_length")).alias("factors")))
    numbered = global_rank(unit, [F.col("song_mid").asc()], "user_id")
    near = _paired_blocks(numbered.select("user_id", "factors"), unit, group_size).applyInPandas(
        _nearest(k + 1, block_size), "user_id long, song_mid string, score double")
    others = (near.select("user_id", F.col("song_mid").alias("similar_mid"), F.col("score").alias("similarity"))
              .join(numbered.select("user_id", "song_mid"), "user_id").where("similar_mid <> song_mid"))
    order = Window.partitionBy("song_mid").orderBy(F.col("similarity").desc(), "similar_mid")
    return (others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("song_mid", "rank", "similar_mid", "similarity"))
