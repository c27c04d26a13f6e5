"""Near-duplicate document detection using SimHash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    struct,
)

from flightlake.llm.arrays import map_slices, utf8_bytes
from flightlake.llm.components import connected_components
from flightlake.llm.frames import document_key, checkpoint_frame, unique_column_name
from flightlake.llm.hamming import find_hamming_edges
from flightlake.llm.hashing import shingle_hashes

# Number of salt values per fingerprint, to avoid skew when joining rows to their groups.
_SALT_BUCKETS = 1024


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the text's shingle hashes.

    Every occurrence of a shingle is counted. Null text or text without words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, content in enumerate(texts.to_pylist()):
            bit_counts, n_shingles = 0, 0
            for hashes in shingle_hashes(content, shingle_words):
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
                bit_counts += bits.sum(axis=0, dtype=np.uint32)
                n_shingles += len(hashes)
            majority_bits[row] = bit_counts > n_shingles // 2
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return map_slices(lambda: compute_fingerprints, "bigint", utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components formed by linking fingerprints within a Hamming distance of
    ``max_distance``. Null and empty texts have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    rows, members, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, doc_id, text
    )
    groups = members.join(representatives, "root").withColumn("salt", explode("salts"))
    return rows.join(groups, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group (see ``near_duplicate_groups``)."""
    _, _, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, doc_id, text
    )
    # Join on the key's fields rather than the struct to reuse the shuffle from dropDuplicates.
    key_cols = {unique_column_name(docs, field): field for field in ("id", "digest")}
    key = document_key(doc_id, text)
    keyed = docs.withColumns({name: key[field] for name, field in key_cols.items()})
    keys_to_keep = representatives.select("leader.key.*").toDF(*key_cols)
    return (
        keyed.dropDuplicates([*key_cols])
        .join(keys_to_keep, [*key_cols], "left_semi")
        .drop(*key_cols)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return fingerprinted rows, distinct fingerprints with roots, and group representatives."""
    rows = checkpoint_frame(
        docs.select(
            col(doc_id).alias("doc_id"),
            document_key(doc_id, text).alias("key"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    ).withColumn("salt", pmod(F.hash("key"), lit(_SALT_BUCKETS)))
    min_doc = F.min(struct(isnull("doc_id").alias("nameless"), "doc_id", "key"))
    fingerprints = checkpoint_frame(
        rows.groupBy("fingerprint").agg(
            min_doc.alias("first"), collect_set("salt").alias("salts")
        )
    )
    roots = connected_components(find_hamming_edges(fingerprints, max_distance))
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    representatives = checkpoint_frame(
        members.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return rows, members, representatives
