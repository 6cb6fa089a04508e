"""Near-duplicate embeddings, found by sorting vectors along random hashes and comparing neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.arrow_groups import whole_groups
from sessionlake.llm.components import connected_components, local_components
from sessionlake.llm.storage import materialize

#: Each pass sorts by 63 new hashes and compares every vector with at least so many that follow it.
WINDOW = 512
#: Share of the pairs right at the least cosine that all passes together may miss, whatever the size of a label.
MISSED = 0.001
#: Labels at most held at once while their sums are taken.
HELD_SUMS = 4096
#: Vectors of one group that meet in a task at once.
BLOCK = 1000


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Binary vectors of one length as rows of length one, in double precision."""
    values = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True, initial=1e-300)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _packed(kind):
    """Vectors as bytes; NULL for those that are zero or hold NULL or non-finite components."""
    def pack(batches):
        for batch in batches:
            lists = batch["embedding"]
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            out = []
            for vector in np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else ():
                out.append(vector.astype(kind).tobytes() if len(vector) and np.isfinite(vector).all() and vector.any() else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(out, pa.binary())], ["vec_id", "label", "vector"])
    return pack


def _sums(kind):
    """Number and sum of the unit vectors of each label and length; a label may come several times."""
    def sums(batches):
        held = {}

        def rows():
            labels, sizes = zip(*held)
            counts, totals = zip(*held.values())
            return pa.RecordBatch.from_arrays([pa.array(labels, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                                               pa.array([t.tobytes() for t in totals], pa.binary())], ["label", "bytes", "n", "total"])
        for batch in batches:
            labels, sizes = batch["label"].to_numpy(), batch["bytes"].to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                at = at[np.argsort(labels[at], kind="stable")]
                unit, (found, starts, counts) = _matrix(batch["vector"].take(pa.array(at)), kind), np.unique(labels[at], return_index=True, return_counts=True)
                for label, n, total in zip(found.tolist(), counts.tolist(), np.add.reduceat(unit, starts, axis=0)):
                    before = held.get((label, int(size)), (0, 0))
                    held[label, int(size)] = before[0] + n, before[1] + total
            if len(held) > HELD_SUMS:
                yield rows()
                held.clear()
        if held:
            yield rows()
    return sums


def passes_needed(n: int, likeness: float, least: float, reach: float) -> int:
    """Passes after which at most ``MISSED`` of the pairs at cosine ``least`` among ``n`` vectors have not met.

    ``likeness`` is the mean cosine of the vectors, and ``reach`` how far apart in the order two still meet.
    A random plane parts a pair in proportion to its angle, seen from the centre of the label, and halves
    the label. A pair meets if no plane parts it until the label is cut into pieces of ``reach``. Where even
    near pairs stand at wide angles from the centre, the label is so dense that no group hangs on one pair.
    """
    if n < 2:
        return 0
    cosine = max((least - likeness) / max(1 - likeness, 1e-9), min(least, 0.5))
    together = 1 - np.arccos(min(cosine, 1 - 1e-9)) / np.pi
    return int(np.ceil(np.log(MISSED) / np.log(1 - (2 + n / reach) ** np.log2(together))))


def _centres(least, reach):
    """The mean of the unit vectors of each label and length, and how many passes they need."""
    def centres(batches):
        for rows, bounds in whole_groups(batches, "label"):
            out = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = rows.slice(start, end - start)
                sizes, counts = group["bytes"].to_numpy(), group["n"].to_numpy()
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    n, centre = int(counts[at].sum()), sum(np.frombuffer(group["total"][i].as_py()) for i in at.tolist())
                    likeness = max(0.0, (centre @ centre - n) / max(n * (n - 1), 1))
                    out.append((group["label"][0].as_py(), int(size), (centre / n).tobytes(), passes_needed(n, likeness, least, reach)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                                             ["label", "bytes", "centre", "passes"])
    return centres


def _hashed(kind, number):
    """Adds 63 hashes of each vector, the sides of random planes through its label's centre that it lies on, as one integer."""
    def hashed(batches):
        for batch in batches:
            sizes, keys = batch["bytes"].to_numpy(), np.zeros(batch.num_rows, np.int64)
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                unit = _matrix(batch["vector"].take(rows), kind)
                unit -= np.frombuffer(b"".join(batch["centre"].take(rows).to_pylist())).reshape(unit.shape)
                sides = unit @ np.random.default_rng([number, int(size)]).normal(size=(unit.shape[1], 63)) > 0
                keys[rows.to_numpy()] = sides @ (1 << np.arange(62, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "label", "vector", "bytes")), pa.array(keys)],
                                             ["vec_id", "label", "vector", "bytes", "hashes"])
    return hashed


def _neighbours(kind, least):
    """Links between vectors less than two ``WINDOW`` places apart, one for each vector at most."""
    def compare(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            held = rows.slice(max(0, rows.num_rows - WINDOW))
            size, label, ids = (rows[c].to_numpy() for c in ("bytes", "label", "vec_id"))
            left, right = [], []
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(size) != 0) | (np.diff(label) != 0)) + 1, [len(size)]])
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if end - start < 2:
                    continue
                unit = _matrix(rows["vector"].slice(start, end - start), kind)
                for at in range(0, len(unit), WINDOW):
                    near = unit[at:at + WINDOW] @ unit[at:at + 2 * WINDOW].T >= least
                    root = local_components(near.shape[1], *np.nonzero(np.triu(near, 1)))
                    tied = np.flatnonzero(root != np.arange(len(root)))
                    left.append(root[tied] + start + at)
                    right.append(tied + start + at)
            if left:
                root = local_components(len(ids), np.concatenate(left), np.concatenate(right))
                tied = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])
    return compare


def _counted(kind, least):
    """How many vectors each vector of a meeting is linked with: those of the other block, or of its own."""
    def count(batches):
        for rows, bounds in whole_groups(batches, "meeting"):
            ids, block, copies = (rows[c].to_numpy() for c in ("vec_id", "block", "copies"))
            links = np.zeros(len(ids), np.int64)
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                unit = _matrix(rows["vector"].slice(start, end - start), kind)
                near = unit @ unit.T >= least
                if (block[start:end] != block[start]).any():
                    near &= block[start:end, None] != block[None, start:end]
                else:
                    np.fill_diagonal(near, True)
                links[start:end] = near @ copies[start:end]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "links"])
    return count


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of vectors with equal ``label`` linked by a cosine of at least ``least``.

    Returns, for each row, ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable over links, itself included) and ``kept`` (whether that is the vector itself). Vectors that are NULL or zero, hold NULL or non-finite components or
    lack a label or id link with nothing, nor do vectors of different lengths. Rows that repeat a ``vec_id`` are
    vectors of their own with one group.

    Equal vectors become one first. Each pass sorts the vectors of a label by new random hashes, so that near ones
    often come close, and compares each with the next ``WINDOW``. Verified pairs of all passes make the groups; two
    groups stay apart only if no pass brought any of their links together. Larger labels, and those whose vectors
    are more alike, get more passes, so that this stays equally rare (:func:`passes_needed`). Within a group all vectors are then
    compared, block by block, to count links exactly; no pairs leave a task.
    """
    kind = "f4" if "float" in embeddings.schema["embedding"].dataType.simpleString() else "f8"
    packed = materialize(embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
                         .mapInArrow(_packed(kind), "vec_id long, label long, vector binary"), "vectors")
    usable = packed.where("vector is not null and label is not null and vec_id is not null")
    first = materialize(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")

    spark = embeddings.sparkSession
    reach = min(WINDOW, max(1.0, first.count() / 2 / int(spark.conf.get("spark.sql.shuffle.partitions"))))
    sized = first.select("vec_id", "label", "vector", F.length("vector").cast("long").alias("bytes"))
    centres = materialize(sized.mapInArrow(_sums(kind), "label long, bytes long, n long, total binary")
                          .repartition("label").sortWithinPartitions("label")
                          .mapInArrow(_centres(least, reach), "label long, bytes long, centre binary, passes long"), "centres")

    links = spark.createDataFrame([], "a long, b long")
    for number in range(centres.agg(F.max("passes")).first()[0] or 0):
        found = sized.join(centres.where(F.col("passes") > number), ["label", "bytes"]).select("vec_id", "label", "vector", "bytes", "centre") \
            .mapInArrow(_hashed(kind, number), "vec_id long, label long, vector binary, bytes long, hashes long") \
            .repartitionByRange("label", "bytes", "hashes").sortWithinPartitions("label", "bytes", "hashes") \
            .mapInArrow(_neighbours(kind, least), "a long, b long")
        links = links.union(materialize(found, "pass"))
    groups = connected_components(links)

    members = first.join(groups, F.col("vec_id") == F.col("id"))
    blocks = members.groupBy(F.col("component").alias("of")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    meetings = members.join(blocks, F.col("component") == F.col("of")) \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("vec_id", "vector", "copies", "block", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
    counts = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_counted(kind, least), "id long, links long") \
        .groupBy("id").agg(F.sum("links").alias("links"))
    known = first.join(groups, F.col("vec_id") == F.col("id"), "left").drop("id").join(counts, F.col("vec_id") == F.col("id"), "left") \
        .select(F.col("label").alias("of_label"), F.md5("vector").alias("digest"), (F.coalesce("links", "copies") - 1).alias("links"),
                F.coalesce("component", "vec_id").alias("component"))
    found = packed.join(known, (F.col("label") == F.col("of_label")) & (F.md5("vector") == F.col("digest")), "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return found.select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
