"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words, and each of its documents the same
expected number of copies: target / words of the source, between 0 and ``MOST_COPIES``.
The whole part of it is taken as it is. Its fraction is the chance of one more
copy, which the cube method turns into yes or no for each document:

* Flight. Chances move along the null space of two constraints, the expected
  words and the expected documents of the source, until one after the other
  becomes 0 or 1. Both sums stay as they are on the way. Long documents are
  decided first, so that short ones are left to even out the sums.
* Landing. The few chances left are rounded so that the words come nearest to
  their expected sum.

Documents are drawn in blocks, so that a source may be of any size. A block hands
on its last ``POOL`` undecided documents, the shortest, to the next turn; the source
lands when all that is left fits one block. Random choices follow from the documents
alone: reruns agree, however the table is divided.

Null and empty texts have size 0; they are sampled like others and add no words.
Rows that share an id are separate documents. Sources are few, one row for each
is kept on the driver.
"""

from __future__ import annotations

import itertools
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import new_run_dir
from rollbook.sources.store import TableStore
from rollbook.sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
TOTAL = Fraction(3, 2)
MOST_COPIES = 2
BLOCK_ROWS = 1 << 16
#: Undecided documents that move together.
POOL = 24
#: Undecided documents whose roundings the landing compares, all of them.
LANDING = 10
_NEAR = 1e-9


def source_targets(sizes: dict, weights=WEIGHTS, total: Fraction = TOTAL, most: int = MOST_COPIES) -> dict:
    """Target words of each source, exactly.

    ``sizes`` has the words of each source; None is the last one. Sources share
    ``total`` times all words by weight. What exceeds ``most`` times a source's own words
    is shared again among the others, until none exceeds it.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = {name: Fraction(0) for name in names}
    rest, open_names = total * sum(sizes.values()), names
    while open_names and rest > 0:
        share = rest / sum(weight[name] for name in open_names)
        for name in open_names:
            targets[name] += share * weight[name]
        full = [name for name in open_names if targets[name] > most * sizes[name]]
        rest = sum((targets[name] - most * sizes[name] for name in full), Fraction(0))
        targets.update({name: Fraction(most * sizes[name]) for name in full})
        open_names = [name for name in open_names if name not in full]
    return targets


def _direction(sizes: np.ndarray) -> np.ndarray:
    """How the chances of a pool move: the first most of all, words and documents in balance."""
    rows = np.stack([np.ones(len(sizes)), sizes / max(sizes[0], 1.0)])
    first = np.zeros(len(sizes))
    first[0] = 1.0
    step = first - rows.T @ np.linalg.lstsq(rows @ rows.T, rows[:, 0], rcond=None)[0]
    if np.abs(step).max() < 1e-6:  # the first cannot move against the others; let the null space choose
        step = np.linalg.svd(rows)[2][-1]
    return step


def cube_flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, pool: int = POOL) -> np.ndarray:
    """Chances after the flight: 0 or 1 but for fewer than ``pool`` documents. Take long documents first."""
    chances = chances.astype(float)
    held: list[int] = []
    for k in range(len(sizes)):
        if not _NEAR < chances[k] < 1 - _NEAR:
            continue
        held.append(k)
        if len(held) < pool:
            continue
        at = np.array(held)
        step, now = _direction(sizes[at].astype(float)), chances[at]
        moves = np.abs(step) > 1e-12
        up = np.where(step > 0, 1 - now, now)[moves] / np.abs(step[moves])
        down = np.where(step > 0, now, 1 - now)[moves] / np.abs(step[moves])
        ahead, back = up.min(), down.min()
        # Either end is chosen so that each document's chance stays right on average.
        now = now + step * (ahead if rng.random() * (ahead + back) < back else -back)
        now = np.where(now < _NEAR, 0.0, np.where(now > 1 - _NEAR, 1.0, now))
        chances[at] = now
        held = at[(now > 0) & (now < 1)].tolist()
    return chances


def _land(sizes: np.ndarray, chances: np.ndarray, missing: float) -> np.ndarray:
    """0 or 1 for each document. ``missing`` words are lacking beyond the chances given."""
    out = np.round(chances)
    undecided = np.flatnonzero((chances > 0) & (chances < 1))
    few = undecided[-LANDING:]
    rest = missing + float((sizes * chances).sum() - (sizes * out).sum() + (sizes[few] * out[few]).sum())
    if len(few):
        choices = np.array(list(itertools.product((0.0, 1.0), repeat=len(few))))
        # Words first, then the number of documents.
        cost = np.abs(choices @ sizes[few] - rest) + 1e-3 * np.abs(choices.sum(axis=1) - chances[few].sum())
        out[few] = choices[int(np.argmin(cost))]
    return out


def balanced_sample(units: DataFrame, store: TableStore) -> DataFrame:
    """``chosen`` (0 or 1) for each row of ``units`` (doc_id, source, size, chance, blocks), balanced by source.

    ``blocks`` is the number of blocks that the source is divided into.
    """
    kind = units.schema["doc_id"].dataType.simpleString()

    def fly(table: pa.Table) -> pa.Table:
        sizes, chances = table.column("size").to_numpy(), table.column("chance").to_numpy()
        # Long documents first; equal ones in an order that only their ids decide.
        order = np.lexsort((table.column("code").to_numpy(), -sizes))
        source, block, blocks = (table.column(c)[0].as_py() for c in ("source", "block", "blocks"))
        rng = np.random.default_rng([zlib.crc32((source or "").encode()), source is None, block, blocks])
        sizes, before = sizes[order].astype(float), chances[order]
        after = cube_flight(sizes, before, rng)
        if blocks == 1:
            after = _land(sizes, after, float((sizes * (before - after)).sum()))
        chances = np.empty(len(order))
        chances[order] = after
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))

    schema = f"doc_id {kind}, source string, size long, chance double, code long, blocks long, block long"
    open_units = units.withColumn("code", F.xxhash64("doc_id", "size"))
    decided, turn = None, 0
    while True:
        block = F.pmod(F.xxhash64("code", F.lit(turn)), F.col("blocks")).alias("block")
        given = open_units.select("doc_id", "source", "size", "chance", "code", "blocks", block)
        store.write(f"flight-{turn}", given.groupBy("source", "blocks", "block").applyInArrow(fly, schema))
        flown = store.read(f"flight-{turn}")
        done = flown.where("chance IN (0, 1)").select("doc_id", "source", "size", F.col("chance").cast("int").alias("chosen"))
        decided = done if decided is None else decided.unionAll(done)
        open_units = flown.where("chance NOT IN (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") * POOL / F.lit(BLOCK_ROWS)))
        if open_units.isEmpty():
            return decided
        turn += 1


def mix_sources(docs: DataFrame, weights=WEIGHTS, total: Fraction = TOTAL, most: int = MOST_COPIES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and ``copies`` in the mix."""
    spark = docs.sparkSession
    store = TableStore(spark, new_run_dir(spark, "source-mix"))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    store.write("sizes", docs.select("doc_id", "source", size.alias("size")))
    sized = store.read("sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    targets = source_targets({r.source: r.size for r in sources}, weights, total, most)

    plan = []
    for r in sources:
        copies = targets[r.source] / r.size if r.size else Fraction(0)
        whole = int(copies)
        plan.append((r.source, r.size, float(targets[r.source]), whole, float(copies - whole), -(-r.rows // block_rows)))
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, whole int, chance double, blocks long")

    def with_plan(rows: DataFrame) -> DataFrame:
        # The plan has one row per source, whatever the number of documents.
        return rows.join(F.broadcast(plan.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    planned = with_plan(sized)
    chosen = with_plan(balanced_sample(planned.where("chance > 0").select("doc_id", "source", "size", "chance", "blocks"), store))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return chosen.select(*columns, (F.col("whole") + F.col("chosen")).alias("copies")).unionAll(
        planned.where("chance = 0").select(*columns, F.col("whole").alias("copies"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
