"""Exact Jaccard join of documents on shingles of five words, as a metric-space join.

Two texts link when their shingle sets have a Jaccard similarity of at least
0.8, that is, a Jaccard distance of at most 0.2. The join works on different
sets only; documents with equal sets are copies of one class.

1. Regions. A global order puts shingles that many texts share last. Linked sets
   share a shingle among the first fifth of each, so every set is placed in the
   regions of those shingles and in no others. Most such shingles occur in one
   text only; they are found first, by short codes, and never placed.
2. Pivots. Each region has one pivot. A set belongs to the pivot that it meets in
   most regions; near copies meet the same one, so most links are found here.
3. Recursion. Regions that still hold sets of different components are joined
   again with more pivots each time. A pivot meets only those members that pass
   the size window, the position window and the triangle-inequality window, then
   leaves the region. The join ends when no region holds two components.

Pairs are compared by sketches first: bit tables that bound the size of the
intersection from above. Only pairs that may link are compared shingle by shingle;
their lists of shingles, which are larger than the texts, are read from the texts again
and never stored for the others.
Components are known after each step, so large groups of near copies are never
compared pair by pair. Sets and shingles are known by 64-bit hashes.

A text of fewer than five words is one shingle. A null text, or one without
words, has no shingles and links with nothing. Repeated rows are copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rollbook.llm.bitfilter import bit_filter, bits_for, may_hold, rows_among
from rollbook.llm.sampling import batch_of, free_name, one_pass, pieces
from rollbook.llm.textbytes import LOWER, NOT_BLANK, find_words, mix, span_hashes, text_slices
from rollbook.operators.households import connected_components
from rollbook.operators.skew import spread_join
from rollbook.session import new_run_dir
from rollbook.sources.store import TableStore
from rollbook.sources.tables import read_table

SHINGLE_WORDS = 5
#: Cells of the table that orders shingles by how common they are. Shingles that share a cell share a place.
CELLS = 1 << 24
#: Shingles of placed sets that a task holds before it hands them on.
HELD_SHINGLES = 1 << 19
#: A shingle is common from this count on; smaller regions need no order.
COMMON = 16


def _shingle_sets(texts):
    """(row, sorted different shingles) of each text of an Arrow column."""
    for first, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, rows = find_words(data, offsets, NOT_BLANK)
        words = span_hashes(data, starts, ends)
        count = max(len(words) - SHINGLE_WORDS + 1, 0)
        runs = np.zeros(count, dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
        runs = mix(runs)
        for row, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            if b - a >= SHINGLE_WORDS:
                yield first + row, np.unique(runs[a : b - SHINGLE_WORDS + 1])
            else:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mix(np.array([short]) * np.uint64(31) + word)[0]
                yield first + row, np.array([short] if b > a else [], dtype=np.uint64)


def _set_name(shingles: np.ndarray) -> int:
    """64-bit name of a set of shingles."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def _different_sets(texts):
    """(row, name, shingles) of the different sets of an Arrow column; ``row`` is the first with the set."""
    seen = set()
    for row, shingles in _shingle_sets(texts):
        if len(shingles) and (name := _set_name(shingles)) not in seen:
            seen.add(name)
            yield row, name, shingles


def _commonness(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are, on a logarithmic scale; 0 for rare ones."""
    cells = counts.groupBy(F.pmod("shingle", F.lit(CELLS)).alias("cell")).agg(F.sum("n").alias("n"))
    found = cells.where(F.col("n") >= COMMON).select("cell", F.least(F.floor(F.log2("n") * 6), F.lit(255)).alias("level")).toArrow()
    levels = np.zeros(CELLS, dtype=np.uint8)
    levels[found["cell"].to_numpy()] = found["level"].to_numpy()
    return levels


def _leading(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles of a set that decide its regions, rarest first.

    A linked set lacks at most a fifth of all shingles, so it has one of these.
    """
    order = np.argsort(levels[(shingles.view(np.int64) % CELLS)], kind="stable")
    return shingles[order[: len(shingles) - (4 * len(shingles) + 4) // 5 + 1]]


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit table with about four bits for each shingle."""
    size = max(1 << int(4 * len(shingles) - 1).bit_length(), 64)
    bits = np.zeros(size, dtype=bool)
    bits[(shingles >> np.uint64(20)) % np.uint64(size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_common_shingles(a: bytes, size_a: int, b: bytes, size_b: int) -> int:
    """The greatest possible size of the intersection of two sets, from their sketches."""
    one, two = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    width = min(len(one), len(two))
    one, two = (np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in (one, two))
    shared, bits_a, bits_b = (int(np.bitwise_count(x).sum()) for x in (one & two, one, two))
    # Shingles that share a bit with another of their set may be common too.
    return min(shared + min(size_a - bits_a, size_b - bits_b), size_a, size_b)


def _read_sets(docs: DataFrame) -> DataFrame:
    """doc_id, name and size of each document's set, and rows with the counts of repeated shingles."""

    kind = to_arrow_type(docs.schema["doc_id"].dataType)

    def repeated(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        often = counts > 2
        nothing = pa.nulls(int(often.sum()), pa.int64())
        return batch_of(
            doc_id=pa.nulls(len(nothing), kind), name=nothing, size=nothing, shingle=shingles[often].view(np.int64), n=counts[often].astype(np.int64)
        )

    def read(batches):
        seen: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            names, sizes = [None] * batch.num_rows, [0] * batch.num_rows
            for row, shingles in _shingle_sets(batch.column("text")):
                if not len(shingles):
                    continue
                names[row], sizes[row] = _set_name(shingles), len(shingles)
                if names[row] not in seen:
                    seen[names[row]] = shingles
                    held += len(shingles)
                if held >= 2 * HELD_SHINGLES:
                    yield repeated(seen)
                    seen, held = {}, 0
            nothing = pa.nulls(batch.num_rows, pa.int64())
            yield batch_of(
                doc_id=batch.column("doc_id"), name=pa.array(names, pa.int64()), size=pa.array(sizes, pa.int64()), shingle=nothing, n=nothing
            )
        if seen:
            yield repeated(seen)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, name long, size long, shingle long, n long"
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _shared_codes(docs: DataFrame, levels) -> np.ndarray:
    """Bit table of the leading shingles that two texts or more have, and a few others."""

    def count(batches):
        for batch in batches:
            found = [_leading(shingles, levels.value) for *_, shingles in _different_sets(batch.column("text"))]
            if found:
                codes, counts = np.unique(np.concatenate(found).astype(np.uint32), return_counts=True)
                yield from pieces(batch_of(code=codes.view(np.int32), twice=counts > 1))

    counts = docs.select("text").mapInArrow(count, "code int, twice boolean").groupBy("code")
    shared = counts.agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 OR twice")
    path = new_run_dir(docs.sparkSession, "shared-shingles")
    shared.select(F.col("code").cast("long")).write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    return bit_filter(shared, bits_for(shared.count()))


def _with_codes(docs: DataFrame) -> DataFrame:
    """The texts, each with a code by which it is found again."""
    return docs.select("text", F.xxhash64("text").alias("code"))


def _placed(docs: DataFrame, levels, shared) -> DataFrame:
    """One row for each region of a set: shingle, name, size and place ``at`` of the shingle.

    A further row of each such set, without a shingle, has its sketch and the code of a text that has the set.
    """

    def rows(members, sets):
        shingle, name, size, at = (np.concatenate(c) for c in zip(*members))
        nothing = pa.nulls(len(shingle), pa.int64())
        yield batch_of(shingle=shingle, name=name, size=size, at=at, sketch=pa.nulls(len(shingle), pa.binary()), code=nothing)
        names, sizes, sketches, codes = zip(*sets)
        nothing = pa.nulls(len(sets), pa.int64())
        yield batch_of(shingle=nothing, name=names, size=sizes, at=nothing, sketch=pa.array(sketches, pa.binary()), code=codes)

    def place(batches):
        members, sets, held = [], [], 0
        for batch in batches:
            codes = batch.column("code").to_numpy()
            for row, name, shingles in _different_sets(batch.column("text")):
                first = _leading(shingles, levels.value)
                at = np.flatnonzero(may_hold(shared.value, first.astype(np.uint32).view(np.int32)))
                if len(at):
                    members.append((first[at].view(np.int64), np.full(len(at), name), np.full(len(at), len(shingles)), at))
                    sets.append((name, len(shingles), _sketch(shingles), codes[row]))
                    held += len(shingles)
                if held >= HELD_SHINGLES:
                    yield from rows(members, sets)
                    members, sets, held = [], [], 0
        if sets:
            yield from rows(members, sets)

    return _with_codes(docs).mapInArrow(place, "shingle long, name long, size long, at long, sketch binary, code long")


def _lists(docs: DataFrame, codes: DataFrame) -> DataFrame:
    """name and shingles of the sets of the texts with the given codes, and of few others."""

    def read(batches):
        for batch in batches:
            found = [(name, shingles.view(np.int64)) for _, name, shingles in _different_sets(batch.column("text"))]
            if found:
                names, lists = zip(*found)
                ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
                yield from pieces(batch_of(name=names, shingles=pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))))

    found = _with_codes(docs).mapInArrow(one_pass(rows_among("code", codes), read), "name long, shingles array<long>")
    return found.dropDuplicates(["name"])


def _replaced(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """``df`` as the next version of a table of this run; it may read the version before, which nothing needs then."""
    before = store.versions(name)
    store.write_version(name, df)
    for version in before:
        store.drop_version(name, version)
    return store.current(name)


class _Sets:
    """Sketches of the placed sets, and their shingles, read for the pairs that need them."""

    def __init__(self, store: TableStore, rows: DataFrame, docs: DataFrame):
        self.store, self.docs = store, docs
        store.write("sketches", rows.groupBy("name").agg(*[F.first(c).alias(c) for c in ("size", "sketch", "code")]))
        self.sketches = store.read("sketches")

    def _with_both(self, pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
        other = table.select(F.col("name").alias("pivot"), *[F.col(c).alias(f"pivot_{c}") for c in columns])
        return pairs.join(table, "name").join(other, "pivot")

    def keep(self, members: DataFrame) -> None:
        """Leave out the sets that are not among ``members``; they meet no others."""
        self.sketches = self.store.read("sketches").mapInArrow(rows_among("name", members.select("name").distinct()), self.sketches.schema)

    def distances(self, pairs: DataFrame, turn: int) -> DataFrame:
        """name, pivot and the least and greatest possible distance; both are exact where the sets may link."""

        def bound(batches):
            for batch in batches:
                columns = (batch.column(c).to_pylist() for c in ("sketch", "size", "pivot_sketch", "pivot_size"))
                most = np.array([most_common_shingles(*row) for row in zip(*columns)], dtype=np.int64)
                total = batch.column("size").to_numpy() + batch.column("pivot_size").to_numpy()
                yield batch_of(most=most, total=total, **{c: batch.column(c) for c in ("name", "pivot", "code", "pivot_code")})

        bounded = self._with_both(pairs, self.sketches, ["size", "sketch", "code"])
        bounded = bounded.mapInArrow(bound, "most long, total long, name long, pivot long, code long, pivot_code long")
        self.store.write(f"bounds-{turn}", bounded)
        bounded = self.store.read(f"bounds-{turn}")
        near, far = bounded.where("9 * most >= 4 * total"), bounded.where("9 * most < 4 * total")
        least = 1 - F.col("most") / (F.col("total") - F.col("most"))
        far = far.select("name", "pivot", least.alias("low"), F.lit(1.0).alias("high"), F.lit(False).alias("linked"))
        if near.isEmpty():
            return far
        lists = _replaced(self.store, "lists", _lists(self.docs, near.select("code").unionAll(near.select("pivot_code")).distinct()))
        both = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
        exact = self._with_both(near, lists, ["shingles"]).select("name", "pivot", "total", both.alias("both"))
        distance = 1 - F.col("both") / (F.col("total") - F.col("both"))
        return exact.select("name", "pivot", distance, distance, F.expr("9 * both >= 4 * total")).unionAll(far).toDF(*far.columns)


def _components(docs: DataFrame, levels, store: TableStore) -> DataFrame:
    """(name, component) of every set that links with a different one."""

    def saved(name: str, df: DataFrame) -> DataFrame:
        store.write(name, df)
        return store.read(name)

    shared = docs.sparkSession.sparkContext.broadcast(_shared_codes(docs, levels))
    placed = _replaced(store, "members", _placed(docs, levels, shared))
    sets = _Sets(store, placed.where("shingle IS NULL"), docs)
    placed = placed.where("shingle IS NOT NULL").select("shingle", "name", "size", "at")
    regions = placed.groupBy("shingle").agg(F.min("name").alias("pivot"), F.max("name").alias("last")).where("pivot != last").drop("last")
    members = _replaced(store, "members", spread_join(placed, regions, ["shingle"]).distinct())

    meetings = members.where("name != pivot").groupBy("name", "pivot").count()
    homes = meetings.groupBy("name").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    homes = saved("homes", sets.distances(homes, 0))
    saved("links-0", homes.where("linked").select(F.col("name").alias("a"), F.col("pivot").alias("b")))

    members, turn, components = members.drop("pivot"), 0, None
    while True:
        links = store.read(f"links-{turn}")
        if components is None or not links.isEmpty():
            # Earlier components take part as stars around their least set.
            links = links if components is None else links.unionAll(components.toDF("a", "b"))
            components = saved(f"components-{turn}", connected_components(links, store, f"edges-{turn}"))
        known = homes.select("name", F.col("pivot").alias("home"), "low", "high").join(
            components.withColumnRenamed("node", "name"), "name", "full"
        )
        placed = members.select("shingle", "name", "size", "at").join(known, "name", "left").withColumns(
            {
                "component": F.coalesce("component", "name"),
                "home": F.coalesce("home", "name"),
                "low": F.coalesce("low", F.lit(0.0)),
                "high": F.coalesce("high", F.lit(0.0)),
            }
        )
        mixed = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
        members = _replaced(store, "members", spread_join(placed, mixed.where("least != greatest").select("shingle"), ["shingle"]))
        if members.isEmpty():
            return components
        # Sixteen times as many pivots a region as before.
        part = F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(16 ** (turn + 1)))
        kept = [F.col(c) for c in ("at", "name", "size", "component", "home", "low", "high")]
        pivots = _replaced(store, "pivots", members.groupBy("shingle", part.alias("part")).agg(F.min(F.struct(*kept)).alias("p")))
        near = (
            "component != p.component"
            " AND 100L * least(size, p.size) >= 80L * greatest(size, p.size)"
            " AND 9L * least(size - at, p.size - p.at) >= 4L * (size + p.size)"
            " AND (home != p.home OR greatest(low - p.high, p.low - high) <= 0.2000001)"
        )
        pairs = members.join(pivots, "shingle").where(near).select("name", F.col("p.name").alias("pivot")).distinct()
        turn += 1
        sets.keep(members)
        found = sets.distances(pairs, turn).where("linked")
        saved(f"links-{turn}", found.select(F.col("name").alias("a"), F.col("pivot").alias("b")))
        # A pivot has met everyone in its region and leaves it.
        members = members.drop("component", "home", "low", "high").join(
            pivots.select("shingle", F.col("p.name").alias("name")), ["shingle", "name"], "left_anti"
        )


def _with_sets(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with the name of each text's shingle set in ``column``; it is null for an empty set."""

    def name(batches):
        for batch in batches:
            names = [None] * batch.num_rows
            for row, shingles in _shingle_sets(batch.column("text")):
                if len(shingles):
                    names[row] = _set_name(shingles)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.int64())], names=[*batch.schema.names, column])

    return docs.mapInArrow(name, T.StructType([*docs.schema.fields, T.StructField(column, T.LongType())]))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. ``set_name`` is equal for documents with equal shingle sets, and
    ``component`` for linked documents, whatever their ids; both are null without words.
    """
    spark = docs.sparkSession
    store = TableStore(spark, new_run_dir(spark, "jaccard-join"))
    store.write("sets-read", _read_sets(docs))
    named = store.read("sets-read").where("n IS NULL").select("doc_id", "name", "size")
    levels = spark.sparkContext.broadcast(_commonness(store.read("sets-read").where("n IS NOT NULL").select("shingle", "n")))
    components = _components(docs, levels, store).withColumnRenamed("node", "name")
    classes = named.where("name IS NOT NULL").groupBy("name").agg(F.min("doc_id").alias("least"))
    classes = classes.join(components, "name", "left").withColumn("component", F.coalesce("component", "name"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    store.write("classes", classes.join(least, "component").select("name", "component", "component_id"))
    return named.join(store.read("classes"), "name", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("name").alias("set_name"),
        "component",
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of linked documents: the one with the smallest doc_id.

    Documents without words link with nothing and all stay.
    """
    found = near_duplicates(docs).where("set_name IS NOT NULL")
    chosen = found.groupBy("component").agg(F.min(F.struct("doc_id", "set_name")).alias("first")).select("first.*")
    own, name, doc_id, again = (free_name(docs, c) for c in ("shingle_set", "chosen_set", "chosen_id", "again"))
    chosen = chosen.select(F.col("doc_id").alias(doc_id), F.col("set_name").alias(name))
    rows = _with_sets(docs, own)
    joined = rows.join(chosen, (F.col(own) == F.col(name)) & F.col("doc_id").eqNullSafe(F.col(doc_id)))
    first = joined.withColumn(again, F.row_number().over(Window.partitionBy(name, doc_id).orderBy(name))).where(F.col(again) == 1)
    return first.select(*docs.columns).unionAll(rows.where(F.col(own).isNull()).select(*docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("set_name", "component")
