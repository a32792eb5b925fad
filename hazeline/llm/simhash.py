"""Near-duplicate detection using SimHash fingerprints and connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit
from xxhash import xxh64_intdigest

from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.hamming import find_spanning_edges
from hazeline.llm.joins import skew_join
from hazeline.llm.text import document_key, text_or_empty
from hazeline.operators.components import connected_components
from hazeline.storage import checkpoint_rows

_HASH_SEED = 42


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_bits: int = 3
) -> DataFrame:
    """Replace ``text`` with a 64-bit ``fingerprint`` and a ``component_id`` in every row.

    All fingerprints within Hamming distance `max_bits` are connected; the search is exact.
    ``component_id`` is the minimum ``doc_id`` in the row's connected component.

    Null or blank texts have fingerprint zero and are grouped like any other. Null ids are ignored,
    so ``component_id`` is null only if every id in the group is null. Duplicate rows are preserved.
    Other columns pass through, and empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    df = passthrough.rows.withColumn(
        "fingerprint", fingerprint(text_or_empty(), shingle_size)
    )
    df = checkpoint_rows(df.drop("text"))
    fingerprints = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_documents")
    )
    labels = _component_ids(checkpoint_rows(fingerprints), max_bits)
    df = skew_join(df, labels, "fingerprint", uses="n_documents", spread=col("doc_id"))
    return passthrough.restored(df, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each `group_near_duplicates` group.

    Null ids sort first here, and duplicate rows are reduced to one. All columns pass through.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    df = passthrough.rows.withColumn("row", document_key())
    keyed_docs = df.select(col("row").alias("doc_id"), "text")
    groups = group_near_duplicates(keyed_docs, shingle_size, max_bits)
    canonical = groups.filter(col("doc_id") == col("component_id"))
    canonical = canonical.select(col("doc_id").alias("row")).distinct()
    deduplicated = df.dropDuplicates(["row"]).join(
        canonical.hint("shuffle_hash"), "row", "semi"
    )
    return passthrough.restored(deduplicated)


def fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is `shingle_size` consecutive ASCII-lowercased words, or all words if there are fewer.
    Repeated shingles count once per occurrence.
    """

    def simhash(utf8: bytes | None) -> bytes:
        words = (utf8 or b"").lower().split()
        starts = range(min(shingle_size, len(words)))
        shingles = map(b" ".join, zip(*(words[start:] for start in starts)))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, [_HASH_SEED] * len(words)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(simhash(value.as_py()) for value in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash_udf(text.cast("binary"))


def _component_ids(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    edges = find_spanning_edges(fingerprints.select("fingerprint"), max_bits)
    # There is only one graph, so contract it fully instead of finishing it in a single task.
    graph = checkpoint_rows(edges.withColumn("graph", lit(0)))
    nodes = connected_components(graph, "graph", edges_per_task=0)
    nodes = nodes.select(col("node").alias("fingerprint"), "component")

    linked = checkpoint_rows(fingerprints.join(nodes, "fingerprint"))
    min_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    linked = skew_join(
        linked, min_ids, "component", uses="n_nodes", spread=col("fingerprint")
    )
    labels = fingerprints.join(
        linked.select("fingerprint", "component_id"), "fingerprint", "left"
    )
    component_id = coalesce("component_id", "first_id").alias("component_id")
    return labels.select("fingerprint", "n_documents", component_id)
