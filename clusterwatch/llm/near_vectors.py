"""Near-duplicate vectors by sorted projection passes.

Every pass hashes a vector to the signs of its products with random directions
and orders the vectors by these bits, so that vectors at a small angle tend to
lie close to each other.  Each vector is compared with the next ones in that
order.  Passes have directions of their own, and the links of all passes are
united into groups.

A window sees only some of the links of a large group.  The links inside groups
are therefore counted by comparing all members, in blocks: a large group is
spread over many tasks, and only counts leave them, never pairs.

Equal vectors are compared once and counted, so a vector that fills a third of
the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.components import connected_components
from clusterwatch.llm.storage import stored

MIN_COSINE = 0.98
PASSES = 16
WINDOW = 32
MEMBERS = 512  # of a group, compared with as many others in one place
_BITS = 32
_BLOCK = 20_000


def _projections(size: int, passes: int) -> np.ndarray:
    return np.random.default_rng([11, size]).standard_normal((size, passes * _BITS))


def _neighbours(groups: np.ndarray, vectors: np.ndarray, min_cosine: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of linked vectors of one group, j following i within the window."""
    found_i, found_j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(window + 1, len(vectors))):
        cosine = np.einsum("ij,ij->i", vectors[:-step], vectors[step:])
        i = np.flatnonzero((cosine >= min_cosine) & (groups[:-step] == groups[step:]))
        found_i.append(i)
        found_j.append(i + step)
    return np.concatenate(found_i), np.concatenate(found_j)


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES,
                   window: int = WINDOW) -> DataFrame:
    """Distinct links (``a`` < ``b``) between rows (``id`` long, ``label``, ``vector`` of doubles) of equal label.

    Of a large group there are enough links to connect it, not all.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for size in {len(row) for row in rows}:
                chosen = np.flatnonzero([len(row) == size for row in rows])
                signs = np.array([rows[i] for i in chosen]) @ _projections(size, passes) > 0
                keys = np.packbits(signs, axis=1).view(">u4").astype(np.int64)
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(chosen), number, np.int32)), batch.column(0).take(pa.array(chosen)),
                         pa.array(keys[:, number]), batch.column(1).take(pa.array(chosen)),
                         batch.column(2).take(pa.array(chosen))], ["pass", "id", "bits", "vector", "label"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            kept.append(batch)
            waiting += len(batch)
            if waiting >= _BLOCK:
                table = pa.Table.from_batches(kept).combine_chunks()
                yield links_of(table)
                kept = table.slice(max(0, len(table) - window)).to_batches()
                waiting = 0
        if kept:
            yield links_of(pa.Table.from_batches(kept).combine_chunks())

    def links_of(table: pa.Table) -> pa.RecordBatch:
        ids = table["id"].to_numpy()
        rows = table["vector"].to_pylist()
        sizes = np.array([len(row) for row in rows])
        groups = np.unique(np.stack([table["pass"].to_numpy(), table["label"].to_numpy(), sizes]), axis=1, return_inverse=True)[1]
        matrix = np.zeros((len(rows), sizes.max(initial=0)))
        for i, row in enumerate(rows):
            matrix[i, :len(row)] = row
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        i, j = _neighbours(groups.ravel(), matrix, min_cosine, window)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j]))], ["a", "b"])

    label = vectors.schema["label"].dataType.simpleString()
    hashed = vectors.select("id", "vector", "label").mapInArrow(
        project, f"pass int, id long, bits long, vector array<double>, label {label}")
    order = ["pass", "label", "bits", "id"]
    return (hashed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, "a long, b long").distinct())


def links_inside(members: DataFrame, min_cosine: float = MIN_COSINE, block: int = MEMBERS) -> DataFrame:
    """(``id``, ``others``) for every row of ``members``: the ``copies`` of other rows of its ``component`` that it links to.

    ``members`` has ``id``, ``component``, ``copies`` and ``vector``.  Those of a
    component are dealt to blocks, and every two blocks are compared in one place.
    """
    crowded = stored(members.groupBy("component").count().where(F.col("count") > block)
                     .select("component", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "crowded_groups")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = members.join(crowded, "component", "left").select(
        "id", "component", "copies", "vector", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        own, other, copies = (table[name].to_numpy() for name in ("own", "other", "copies"))
        vectors = np.array(table["vector"].to_pylist())
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        others = np.zeros(len(own), np.int64)
        if own[0] == other[0]:
            linked = vectors @ vectors.T >= min_cosine
            np.fill_diagonal(linked, False)
            others += linked @ copies
        else:
            low, high = np.flatnonzero(own < other), np.flatnonzero(own > other)
            linked = vectors[low] @ vectors[high].T >= min_cosine
            others[low], others[high] = linked @ copies[high], copies[low] @ linked
        return pa.table({"id": table["id"], "others": others})

    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return (dealt.groupBy("component", *pair).applyInArrow(compare, "id long, others long")
            .groupBy("id").agg(F.sum("others").alias("others")))


def near_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Per row of ``embeddings``: its id, ``n_links`` and ``component_id``, the smallest id in reach over links.

    Rows link if their labels (whole numbers) are equal and the cosine of their
    vectors, in double precision, is ``min_cosine`` or more.  A null label, or a
    vector that is null, zero, or holds a null, NaN or infinite component, links
    with nothing.  Repeated rows count as rows of their own.  Other columns are
    ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    classes = stored(rows.where("usable").groupBy("label", "vector")
                     .agg(F.min("id").alias("class"), F.count("*").alias("copies")), "classes")
    links = stored(linked_vectors(classes.select(F.col("class").alias("id"), "label", "vector"), min_cosine, passes, window),
                   "vector_links")
    groups = connected_components(links).withColumnRenamed("node", "class")
    members = stored(classes.join(groups, "class").select(F.col("class").alias("id"), "component", "copies", "vector"), "members")
    linked = links_inside(members, min_cosine).withColumnRenamed("id", "class")
    found = stored(classes.join(linked, "class", "left").join(groups, "class", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id")), "linked_classes")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (rows.where("usable").join(found, ["label", "vector"]).select("id", "n_links", "component_id")
            .unionByName(alone).withColumnRenamed("id", id_col))
