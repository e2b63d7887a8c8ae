"""Mixing document sources to target word counts by balanced sampling.

Every source gets a share of a word budget by weight, but no more than a fixed
multiple of its own words.  A document enters the mix a whole number of times:
the full multiples at once, the rest as an inclusion probability.  The cube
method turns those fractions into yes or no while it keeps the source's word and
document totals: it moves the probabilities of three documents at a time along
the one direction that changes neither total, until one of them reaches 0 or 1.

Blocks of a source are settled apart from each other.  Each leaves two open
documents at most, which meet in the next pass, so the passes shrink by three
orders of magnitude.  A dozen documents of all sizes are kept back in the last
block of a source, and land together with its last two where the totals fit best.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveworks.llm.storage import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (3, 1, 2)     # of the sources in order, repeating
BUDGET = 1.5            # words of the mix by words of the input
MOST_COPIES = 2         # of a document, and so of a source
BLOCK_DOCUMENTS = 2000  # settled in one task at a time
LANDING_DOCUMENTS = 12  # kept back to fit a source's totals


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _unit(docs: DataFrame) -> Column:
    """Tells documents without an id apart, by their text; 0 for those with one."""
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   cap: float = MOST_COPIES) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``documents``, ``target``.

    Sources are weighted in code point order, null last.  What a capped source
    cannot take goes to the others by weight: with sources in order of
    cap * size / weight, those before the water level are full.  The windows run
    over one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    total = total.withColumn("w", turn.cast("double")).withColumn("full", cap * F.col("source_size"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("full") / F.col("w"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (budget * F.sum("source_size").over(every) - left("full")) / (F.sum("w").over(every) - left("w"))
    total = total.withColumn("level", level).withColumn("is_full", F.col("level") * F.col("w") >= F.col("full"))
    water = F.max(F.when(~F.col("is_full"), F.col("level"))).over(every)
    return total.select("source", "source_size", "documents",
                        F.when(F.col("is_full"), F.col("full")).otherwise(water * F.col("w")).alias("target"))


def settle(block: pd.DataFrame) -> pd.DataFrame:
    """One cube flight over the open documents of a block: ``open`` moves to 0 or 1 for all but two.

    A block marked ``last`` also lands what is open.
    """
    block = block.sort_values(["size", "doc_id", "unit"], ascending=[False, True, True], na_position="last").reset_index(drop=True)
    size, share = block["size"].astype(float).tolist(), block["open"].tolist()
    n, close = len(block), 1e-9
    wanted = np.array([sum(s * p for s, p in zip(size, share)), sum(share)])
    last = bool(block["last"].iloc[0])
    kept_back = set(np.linspace(0, n - 1, min(n, LANDING_DOCUMENTS)).astype(int).tolist()) if last else set()
    seed = f"{block['source'].iloc[0]}|{block['block'].iloc[0]}|{n}"
    draw = random.Random(zlib.crc32(seed.encode())).random
    held: list[int] = []
    for i in range(n):
        if not close < share[i] < 1 - close:
            share[i] = float(round(share[i]))
            kept_back.discard(i)
        elif i not in kept_back:
            held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (size[k] for k in held)
        direction = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - share[k]) / d if d > 0 else share[k] / -d for k, d in zip(held, direction) if d)
        down = min(share[k] / d if d > 0 else (1 - share[k]) / -d for k, d in zip(held, direction) if d)
        step = up if draw() * (up + down) < down else -down
        for k, d in zip(held, direction):
            share[k] += step * d
            if not close < share[k] < 1 - close:
                share[k] = float(round(share[k]))
        held = [k for k in held if 0 < share[k] < 1]
    if last and (landing := held + sorted(kept_back)):
        settled = np.array([[size[k] * p, p] for k, p in enumerate(share) if k not in set(landing)]).reshape(-1, 2).sum(0)
        picks = np.arange(1 << len(landing))[:, None] >> np.arange(len(landing)) & 1
        misfit = np.abs(picks @ np.array([[size[k], 1.0] for k in landing]) + settled - wanted)
        best = np.lexsort((misfit[:, 1], misfit[:, 0]))[0]
        for k, x in zip(landing, picks[best]):
            share[k] = float(x)
    block["open"] = share
    return block


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
             cap: int = MOST_COPIES) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns a row per
    source, id and ``unit``: ``copies``, and its source's ``source_size`` and
    ``target`` in words.  Rows that share source and id are taken or left together,
    and rows without an id if they share source and text.
    """
    sizes = stored(docs.select("source", "doc_id", _unit(docs).alias("unit"), word_count(F.col("text")).alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, budget, cap), "source-targets")
    units = sizes.groupBy("source", "doc_id", "unit").agg(F.sum("size").alias("size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    t = targets.withColumnRenamed("source", "of")
    units = units.join(t, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("ratio", ratio)
    units = units.withColumn("whole", F.floor("ratio").cast("int")).withColumn("open", F.col("ratio") - F.col("whole"))

    schema = "source string, doc_id long, unit long, size long, open double, block long, last boolean"
    largest = targets.agg(F.max("documents")).first()[0] or 0
    blocks_of = F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
    settled, level, rows = None, 0, units
    while largest:
        rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(level), "doc_id", "unit"), F.greatest(blocks_of, F.lit(1))))
        rows = rows.withColumn("last", blocks_of <= 1)
        done = stored(rows.select("source", "doc_id", "unit", "size", "open", "block", "last")
                      .groupBy("source", "block").applyInPandas(settle, schema), f"settled-{level}")
        is_open = (F.col("open") > 0) & (F.col("open") < 1)
        settled = done.where(~is_open) if settled is None else settled.union(done.where(~is_open))
        if largest <= BLOCK_DOCUMENTS:
            break
        left = done.where(is_open).drop("block", "last")
        counts = stored(left.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("documents")), "open-documents")
        largest = counts.agg(F.max("documents")).first()[0] or 0
        rows = left.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        level += 1
    if settled is None:
        return units.select("source", "doc_id", "unit", F.lit(0).alias("copies"), "source_size", "target")
    return (settled.join(t, F.col("source").eqNullSafe(F.col("of"))).withColumn("ratio", ratio)
            .select("source", "doc_id", "unit", (F.floor("ratio") + F.col("open")).cast("int").alias("copies"), "source_size", "target"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document, its size and the words that the mix takes of it."""
    plan = plan_mix(docs).withColumnsRenamed({"source": "of", "doc_id": "id"})
    sized = docs.select("doc_id", "source", _unit(docs).alias("of_unit"), word_count(F.col("text")).alias("size"))
    return (sized.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
                       & (F.col("of_unit") == F.col("unit")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: each as many times as planned, with its own columns."""
    name = free_name(docs, "_plan")
    plan = plan_mix(docs).where("copies > 0").select(F.struct("source", "doc_id", "unit", "copies").alias(name))
    # Hashing the short side of the plan spares a sort of all texts.
    planned = docs.join(plan.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(F.col(name)["doc_id"])
                        & docs["source"].eqNullSafe(F.col(name)["source"]) & (_unit(docs) == F.col(name)["unit"]))
    copies = F.explode(F.sequence(F.lit(1), F.col(name)["copies"])).alias(name)
    return planned.select(*docs.columns, copies).drop(name)
