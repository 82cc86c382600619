"""Information-theoretic sanitisation of personal data.

Protected entities are the e-mail addresses, IP addresses, card numbers and
phone numbers found in the texts. A word that keeps appearing beside one entity,
in different texts, and hardly anywhere else gives the entity away even where
the entity itself is masked. The corpus shows how strongly:

* p(entity | word) is the share of the different texts with the word that have it
  within ``NEAR_WORDS`` words of the entity;
* the disclosure in bits is log2(p(entity | word) / p(entity)), with p(entity)
  the share of texts that hold it.

Words past both thresholds are disclosing terms. The strongest are removed, the
others are replaced by a general mark. Copies of a text count once, so a repeated
text does not turn its own words into terms; a signature under many texts does.

A null text has no spans and stays null. Repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.llm.bitfilter import bit_filter, may_hold
from rollbook.llm.sampling import batch_of, one_pass
from rollbook.llm.textbytes import ALPHANUMERIC, LOWER, find_words, output_schema, span_hashes, text_slices
from rollbook.session import new_run_dir
from rollbook.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM, REMOVED = "term", "removed_term"
NEAR_WORDS = 4
MIN_TEXTS = 3
MIN_SHARE = 0.5
REMOVE_SHARE = 0.9
MIN_BITS = 3.0
BLOCK_TERMS = 1_000_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits that an earlier start has ruled out.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

_SPANS = "personal_spans_of_text"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all entities, by kind and then by start, in code points."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not _DIGITS.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.findall(found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def _coded_words(data: np.ndarray, offsets: np.ndarray):
    """Starts, ends, rows and codes of the words of a slice."""
    data = LOWER[data]
    starts, ends, rows = find_words(data, offsets, ALPHANUMERIC)
    return starts, ends, rows, span_hashes(data, starts, ends)


def _begins(data: np.ndarray) -> np.ndarray:
    """True for the first byte of each character."""
    return (data & 0xC0) != 0x80


def _beside_entities(docs: DataFrame) -> DataFrame:
    """Entities with the words around them: entity, text and word, as codes."""

    def read(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = personal_spans(text)
                if not spans:
                    continue
                data = text.encode()
                byte_at = np.append(np.flatnonzero(_begins(np.frombuffer(data, np.uint8))), len(data))
                starts, ends, _, codes = _coded_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                own = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
                for kind, start, end in spans:
                    name = f"{kind}:{text[start:end]}".encode()
                    entity = int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "little", signed=True)
                    first = int(np.searchsorted(ends, byte_at[start], side="right"))
                    last = int(np.searchsorted(starts, byte_at[end]))
                    near = [*range(max(first - NEAR_WORDS, 0), first), *range(last, min(last + NEAR_WORDS, len(codes)))]
                    rows += [(entity, own, int(codes[i].view(np.int64))) for i in near]
            if rows:
                entity, own, word = zip(*rows)
                yield batch_of(entity=entity, text=own, word=word)

    return docs.select("text").mapInArrow(read, "entity long, text long, word long")


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Words that give an entity away: word code, share of its texts, and bits disclosed."""
    spark = docs.sparkSession
    run = new_run_dir(spark, "disclosing-terms")
    _beside_entities(docs).distinct().write.parquet(f"{run}/beside")
    beside = spark.read.parquet(f"{run}/beside")
    together = beside.groupBy("entity", "word").agg(F.count("*").alias("together"))
    # A word beside too many other entities can't reach the share, wherever else it stands.
    near = beside.select("word", "text").distinct().groupBy("word").agg(F.count("*").alias("near"))
    together = together.where(F.col("together") >= MIN_TEXTS).join(near, "word")
    together.where(F.col("together") >= MIN_SHARE * F.col("near")).drop("near").write.parquet(f"{run}/together")
    together = spark.read.parquet(f"{run}/together")
    shared = spark.sparkContext.broadcast(bit_filter(together.select("word").distinct()))

    def read(batches):
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                _, _, rows, codes = _coded_words(data, offsets)
                texts = np.repeat(span_hashes(data, offsets[:-1], offsets[1:]), np.diff(rows))
                chosen = may_hold(shared.value, codes.view(np.int64))
                pairs = np.unique(np.stack([codes[chosen], texts[chosen]]), axis=1).view(np.int64)
                yield batch_of(word=pairs[0], text=pairs[1])

    everywhere = docs.select("text").mapInArrow(read, "word long, text long").join(together.select("word").distinct(), "word", "left_semi")
    uses = everywhere.distinct().groupBy("word").agg(F.count("*").alias("uses"))
    texts = beside.select("entity", "text").distinct().groupBy("entity").agg(F.count("*").alias("texts"))
    share = F.col("together") / F.greatest("uses", "together")
    strength = together.join(uses, "word").join(texts, "entity").select(
        "word", share.alias("share"), F.log2(share * float(max(docs.count(), 1)) / F.col("texts")).alias("bits")
    )
    found = strength.where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS))
    return found.groupBy("word").agg(F.max("share").alias("share"), F.max("bits").alias("bits"))


def _term_blocks(terms: DataFrame, block_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted word codes and whether each is removed, block by block."""
    block: list[tuple[int, bool]] = []
    for row in terms.toLocalIterator():
        block.append((row.word, row.share >= REMOVE_SHARE))
        if len(block) == block_terms:
            yield _sorted_terms(block)
            block = []
    if block:
        yield _sorted_terms(block)


def _sorted_terms(block: list[tuple[int, bool]]) -> tuple[np.ndarray, np.ndarray]:
    block.sort()
    return np.array([word for word, _ in block]), np.array([removed for _, removed in block])


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("last", pa.int32())]))


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    return pa.RecordBatch.from_arrays([values if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)


def _spans(docs: DataFrame, terms: DataFrame, block_terms: int, then, schema) -> DataFrame:
    """Apply ``then`` to batches of ``docs`` with a last column of the spans of all entities and disclosing terms."""
    shared = [docs.sparkSession.sparkContext.broadcast(block) for block in _term_blocks(terms, block_terms)]

    def find(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "last"), s)) for s in personal_spans(t.as_py() or "")] for t in batch.column("text")]
            for first, data, offsets in text_slices(batch.column("text")) if shared else ():
                starts, ends, rows, codes = _coded_words(data, offsets)
                codes = codes.view(np.int64)
                character = np.concatenate([[0], np.cumsum(_begins(data))])
                for block in shared:
                    words, removed = block.value
                    at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
                    for i in np.flatnonzero(words[at] == codes).tolist():
                        row = int(np.searchsorted(rows, i, side="right")) - 1
                        start, last = (int(character[x] - character[offsets[row]]) for x in (starts[i], ends[i]))
                        if all(last <= s["start"] or s["last"] <= start for s in found[first + row]):
                            found[first + row].append({"kind": REMOVED if removed[at[i]] else TERM, "start": start, "last": last})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _ARROW_SPANS)], names=[*batch.schema.names, _SPANS])

    return docs.mapInArrow(one_pass(find, then), schema)


def find_personal_data(docs: DataFrame, terms: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Counts by kind and all spans of every document.

    Spans read ``kind:start:end`` in code points, by kind and then by start.
    ``base_sha256`` is the digest of the entities alone, without terms.
    """
    columns = [*(f"n_{kind}" for kind in KINDS), "n_term"]

    def digest(batches):
        order = [*KINDS, TERM, REMOVED]
        for batch in batches:
            counts, base, spans = [], [], []
            for found in batch.column(_SPANS).to_pylist():
                found.sort(key=lambda s: (order.index(s["kind"]), s["start"]))
                names = [f"{s['kind']}:{s['start']}:{s['last']}" for s in found]
                own = [sum(s["kind"] == kind for s in found) for kind in KINDS]
                counts.append([*own, len(found) - sum(own)])
                base.append(hashlib.sha256(",".join(names[: sum(own)]).encode()).hexdigest())
                spans.append(",".join(names))
            by_kind = np.array(counts, dtype=np.int64).reshape(-1, len(columns)).T
            yield batch_of(
                doc_id=batch.column("doc_id"),
                **dict(zip(columns, map(np.ascontiguousarray, by_kind))),
                base_sha256=pa.array(base, pa.string()),
                spans=pa.array(spans, pa.string()),
            )

    schema = output_schema(docs, *(f"{c} long" for c in columns), "base_sha256 string", "spans string")
    return _spans(docs.select("doc_id", "text"), terms, block_terms, digest, schema)


def sanitize(docs: DataFrame, terms: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``docs`` with entities and terms masked as ``[EMAIL]`` or ``[TERM]``, and the strongest terms removed."""

    def mask(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, found in enumerate(batch.column(_SPANS).to_pylist()):
                parts, position = [], 0
                for span in sorted(found, key=lambda s: (s["start"], -s["last"])):
                    if span["last"] <= position:
                        continue
                    parts.append(texts[row][position : span["start"]] if span["start"] > position else "")
                    parts.append("" if span["kind"] == REMOVED else f"[{span['kind'].upper()}]")
                    position = span["last"]
                if parts:
                    texts[row] = "".join([*parts, texts[row][position:]])
            batch = _replace(batch, "text", pa.array(texts, batch.column("text").type))
            keep = [i for i, name in enumerate(batch.schema.names) if name != _SPANS]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep], names=[batch.schema.names[i] for i in keep])

    return _spans(docs, terms, block_terms, mask, T.StructType(docs.schema.fields))


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing terms of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, disclosing_terms(docs))
