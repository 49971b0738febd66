"""Near-duplicate documents by the Jaccard similarity of their word shingles, without losing a link.

Two documents link when their sets of five-word shingles share three quarters
of their union.  Their symmetric difference is then at most a third of either
set, so:

1. Equal sets are one class, represented by its first row.
2. A document of which too few shingles occur elsewhere has no partner.
3. For the others, the shingles are XORed into the lanes of a parity sketch;
   documents of one size band use the same lanes.  A shingle in one set only
   changes one lane, so differing lanes are a lower bound of the symmetric
   difference, and linked documents agree in some lane (pigeonhole).  Joining
   on a document's rarest lanes, one more than may differ, finds every link.
4. Documents that meet in a lane are compared exactly: first each with the
   smallest, then, where different components meet, block by block; a block
   reports only which components its links join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.arrow_rows import per_document, slices
from tierlake.llm.key_bitmap import key_bitmap, marked
from tierlake.llm.row_keys import ROW_KEY, keyed_rows, read_keyed
from tierlake.llm.words import WordBlock, mix, word_blocks
from tierlake.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Sets below this size keep each shingle in a lane of its own.
SMALL_SET = 64
COMPARED_PAIRS = 256
#: Documents that may still link are compared in blocks of about so many.
BLOCK_DOCUMENTS = 256
MATRIX_COLUMNS = 8192


def _shingles(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle; a document of fewer than five words is one shingle."""
    starts = block.window_starts(SHINGLE_WORDS)
    hashes, documents = block.window_hashes(starts, SHINGLE_WORDS), block.document_of_word[starts]
    short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE_WORDS))
    if len(short):
        hashes = np.concatenate([hashes, block.window_hashes(block.offsets[short], block.counts[short])])
        documents = np.concatenate([documents, short])
    again = pd.Series(hashes ^ mix(documents.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
    return documents[~again], hashes[~again]


def _describe(texts: pa.Array) -> dict[str, np.ndarray]:
    sizes, keys = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for block in word_blocks(texts, lower=True):
        documents, hashes = _shingles(block)
        sums = np.zeros(block.documents, dtype=np.uint64)
        np.add.at(sums, documents, mix(hashes))
        sizes.append(np.bincount(documents, minlength=block.documents))
        keys.append(sums)
    return {"n_shingles": np.concatenate(sizes), "set_key": np.concatenate(keys).view(np.int64)}


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``row_key, doc_id, n_shingles, set_key``; equal sets have equal keys, and a null text has an empty set."""
    return per_document(documents, lambda: _describe, "n_shingles long, set_key long", ("row_key", "doc_id"))


#: How many shingles, first in hash order, decide whether a set may have a partner, and how many of them must
#: occur elsewhere.  A quarter of a set may be missing from its partner, which can be a third larger.
SAMPLED = "least(n_shingles, n_shingles div 4 + n_shingles div 12 + 2)"
SHARED = "least(n_shingles, n_shingles div 16 + 1)"


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            documents, hashes = _shingles(block)
            order = np.lexsort((hashes, documents))
            sizes = np.bincount(documents, minlength=block.documents)
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = order[place < np.repeat(sizes // 4 + sizes // 12 + 2, sizes)]
            ids = batch.column("row_key").take(pa.array(documents[chosen] + block.first))
            # Shorter hashes do: where two shingles share one, a document more is looked at.
            yield pa.record_batch([ids, pa.array((hashes[chosen] >> np.uint64(24)).view(np.int64))], ["row_key", "shingle"])


def _candidates(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Keys of one row for each distinct set of which enough shingles occur in other documents."""
    first = documents.select("row_key", "text").mapInArrow(_first_shingles, "row_key long, shingle long")
    alone = first.groupBy("shingle").agg(F.count("*").alias("n"), F.min("row_key").alias("row_key")).filter("n = 1")
    alone = alone.groupBy("row_key").agg(F.count("*").alias("alone"))
    classes = sets.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("row_key").alias("row_key"))
    enough = F.expr(SAMPLED) - F.coalesce("alone", F.lit(0)) >= F.expr(SHARED)
    return classes.join(alone, "row_key", "left").filter(enough).select("row_key")


def _texts_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``row_key, text`` of the chosen rows; a bitmap of their keys keeps most other texts out of the join."""
    chosen = chosen.checkpoint()
    bitmap = rows.sparkSession.sparkContext.broadcast(key_bitmap(chosen.select(F.xxhash64("row_key").alias("key"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(marked(bitmap.value, batch.column("key").to_numpy()))).select(["row_key", "text"])

    likely = rows.select("row_key", "text", F.xxhash64("row_key").alias("key")).mapInArrow(run, "row_key long, text string")
    return likely.join(chosen, "row_key")


def parity_sketch(documents: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, band and value of each used lane of the documents' sketches.

    Bands start at ``SMALL_SET`` and grow fourfold.  A document whose partner
    may lie in the next band has a sketch in that band too.
    """
    band = np.where(sizes < SMALL_SET, 0, 1 + np.log2(np.maximum(sizes, SMALL_SET) // SMALL_SET).astype(np.int64) // 2)
    border = SMALL_SET * 4**band
    parts = []
    for own, chosen in ((band, sizes > 0), (band + 1, sizes >= 0.75 * border)):
        rows = np.flatnonzero(chosen[documents])
        lanes = np.where(own == 0, 1 << 40, SMALL_SET // 2 * 4**own)  # half to two shingles a lane
        owner, hashed = documents[rows], hashes[rows]
        lane = (mix(hashed) >> np.uint64(8)) % lanes[owner].astype(np.uint64)
        order = np.lexsort((lane, owner))
        owner, lane, hashed = owner[order], lane[order], hashed[order]
        if len(owner):
            first = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (lane[1:] != lane[:-1])])
            value = np.bitwise_xor.reduceat(hashed, first) ^ mix(lane[first] * np.uint64(64) + own[owner[first]].astype(np.uint64))
            parts.append((owner[first], own[owner[first]], mix(value)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, dtype=np.int64),) * 3


def _lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            documents, hashes = _shingles(block)
            sizes = np.bincount(documents, minlength=block.documents)
            owner, band, value = parity_sketch(documents, hashes, sizes)
            # Lanes that linked documents must agree in, beyond those that may differ.
            key = owner * 64 + band
            used = np.bincount(key, minlength=1)[key]
            ids = batch.column("row_key").take(pa.array(owner + block.first))
            columns = [ids, pa.array(band.astype(np.int32)), pa.array(value.astype(np.uint64).view(np.int64)), pa.array((sizes[owner] // 3 + 1 - used).astype(np.int64))]
            yield pa.record_batch(columns, ["row_key", "band", "lane", "spare"])


def _meetings(texts: DataFrame) -> DataFrame:
    """``lane, row_key`` for the rarest lanes of each document that others share."""
    # Counting reads all columns, so that Spark shuffles the lanes once for the counts and the join.
    lanes = texts.mapInArrow(_lanes, "row_key long, band int, lane long, spare long").filter("lane is not null").repartition("lane")
    shared = lanes.groupBy("lane").agg(F.expr("count(row_key, band, spare)").alias("n")).filter("n > 1")
    own = Window.partitionBy("row_key", "band")
    ranked = lanes.join(shared, "lane").withColumn("place", F.row_number().over(own.orderBy("n", "lane"))).withColumn("shared", F.count("*").over(own))
    # Unshared lanes are the rarest: they use up places before any shared one.
    return ranked.filter(F.col("place") <= F.col("spare") + F.col("shared")).select("lane", "row_key").checkpoint()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), COMPARED_PAIRS):
            some = batch.slice(first, COMPARED_PAIRS)
            found = [
                (documents + block.first, hashes)
                for side in ("src_text", "dst_text")
                for block in word_blocks(some.column(side), lower=True)
                for documents, hashes in [_shingles(block)]
            ]
            rows, hashes = (np.concatenate(x) for x in zip(*found))
            again = pd.Series(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
            both = np.bincount(rows[again], minlength=len(some))
            union = np.bincount(rows[~again], minlength=len(some))
            yield some.select(["src", "dst"]).filter(pa.array((100 * both >= 75 * union) & (union > 0)))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` whose texts are similar enough."""
    src, dst = (texts.select(F.col("row_key").alias(side), F.col("text").alias(f"{side}_text")) for side in ("src", "dst"))
    return pairs.join(src, "src").join(dst, "dst").select("src", "dst", "src_text", "dst_text").mapInArrow(_similar, "src long, dst long")


def _common_shingles(documents: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """How many shingles each two of ``size`` documents share."""
    codes, distinct = pd.factorize(hashes)
    shared = np.bincount(codes, minlength=len(distinct)) > 1
    place = np.cumsum(shared) - 1
    kept = shared[codes]
    columns, rows = place[codes[kept]], documents[kept]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    common = np.zeros((size, size), dtype=np.float32)
    for first in range(0, int(shared.sum()), MATRIX_COLUMNS):
        own = slice(*np.searchsorted(columns, [first, first + MATRIX_COLUMNS]))
        matrix = np.zeros((size, MATRIX_COLUMNS), dtype=np.float32)
        matrix[rows[own], columns[own] - first] = 1
        common += matrix @ matrix.T
    return common.astype(np.int64)


def _new_links(table: pa.Table) -> pa.Table:
    """Pairs of components that a link joins, as few as join them all."""
    found = [
        (documents + block.first, hashes)
        for block in word_blocks(table.column("text").combine_chunks(), lower=True)
        for documents, hashes in [_shingles(block)]
    ]
    documents, hashes = (np.concatenate(x) for x in zip(*found))
    common = _common_shingles(documents, hashes, len(table))
    sizes = np.bincount(documents, minlength=len(table))
    names = table.column("component").to_numpy()
    component = names.copy()
    linked = (100 * common >= 75 * (sizes[:, None] + sizes - common)) & (component[:, None] != component)
    links = []
    for a, b in zip(*np.nonzero(np.triu(linked))):
        if component[a] != component[b]:
            component[component == component[b]] = component[a]
            links.append((names[a], names[b]))
    src, dst = zip(*links) if links else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _components(texts: DataFrame) -> DataFrame:
    """``id, component`` of the documents by their links."""
    meetings = _meetings(texts)
    nodes = texts.select(F.col("row_key").alias("id"))
    hubs = meetings.groupBy("lane").agg(F.min("row_key").alias("dst"))
    stars = meetings.join(hubs, "lane").filter("row_key != dst").select(F.col("row_key").alias("src"), "dst").distinct().checkpoint()
    links = _links(stars, texts).checkpoint()
    labels = connected_components(nodes, links).checkpoint()

    # Lanes where several components meet may still hide links between them.
    members = meetings.join(labels.withColumnRenamed("id", "row_key"), "row_key")
    open_lanes = members.groupBy("lane").agg(F.min("row_key").alias("dst"), F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    near = members.join(open_lanes.select("lane", "dst"), "lane").select(F.col("row_key").alias("src"), "dst").distinct().checkpoint()
    clusters = connected_components(near.select(F.col("src").alias("id")), near).withColumnRenamed("component", "cluster")
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    dealt = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("n")), "cluster").join(labels, "id")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    compared = dealt.select("cluster", "low", "high", F.col("id").alias("row_key"), "component").join(texts, "row_key")
    rest = compared.groupBy("cluster", "low", "high").applyInArrow(_new_links, "src long, dst long")
    merged = connected_components(labels.select(F.col("component").alias("id")), rest.checkpoint())
    merged = merged.select(F.col("id").alias("part"), F.col("component").alias("whole"))
    return labels.join(merged, labels["component"] == merged["part"]).select("id", F.col("whole").alias("component"))


def near_duplicate_rows(documents: DataFrame) -> DataFrame:
    """``row_key, doc_id, n_shingles`` of each row, and of its component's ``first`` row the ``doc_id`` and ``row_key``.

    The first row has the smallest id, null ids last, and among those the
    smallest key.  Keys are those of ``documents`` if these have some.
    """
    rows = keyed_rows(documents).select(F.col(ROW_KEY).alias("row_key"), F.col("doc_id").cast("long"), "text")
    sets = shingle_sets(rows).checkpoint()
    texts = _texts_of(rows, _candidates(rows, sets)).checkpoint()
    labels = _components(texts).withColumnRenamed("id", "class_row")
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    classes = sets.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("row_key").alias("class_row"), F.min(own).alias("first"))
    classes = classes.join(labels, "class_row", "left").withColumn("component", F.coalesce("component", "class_row")).checkpoint()
    firsts = classes.groupBy("component").agg(F.min("first").alias("first"))
    classes = classes.drop("first").join(firsts, "component").select("set_key", "n_shingles", "first")
    class_key = [F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"), "n_shingles"]
    joined = sets.select("row_key", "doc_id", *class_key).join(classes, ["set_key", "n_shingles"], "left")
    return joined.select("row_key", "doc_id", "n_shingles", F.coalesce("first", own).alias("first"))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that a document reaches by links, itself included.

    Words are lower-cased for A-Z only.  Null texts and texts without words
    have an empty set and no link.  Each row gives one row, also where ids are
    null or repeated; ``component_id`` is null if all ids of a component are.
    """
    return near_duplicate_rows(documents).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_keyed(spark, f"{data_dir}/documents.parquet"))
