"""Near-duplicate detection: Chosen Path trees generate candidates, which are verified on the full shingle sets."""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.literals import sql_name
from lintel.llm.chosen_paths import ChosenPathForest
from lintel.llm.components import connected_components
from lintel.llm.shingles import minhash_signature, build_shingle_sets
from lintel.llm.texts import select_document_texts, map_texts
from lintel.llm.tiles import BlockComparator
from lintel.operators.lookup import LookupTable
from lintel.support.parallel import repartition_if_small
from lintel.support.storage import materialize


def _compute_minhash_signatures(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(batch["text"], shingle_size)
        set_keys = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return [
            batch["doc_id"],
            list(map(len, shingle_sets)),
            set_keys,
            [minhash_signature(shingles).tobytes() for shingles in shingle_sets],
        ]

    return map_texts(
        repartition_if_small(texts_df, "doc_id"),
        hash_batch,
        "doc_id long, n_shingles long, set_key binary, tokens binary",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 64,
    block_size: int = 512,
) -> DataFrame:
    """Link documents whose word shingles have Jaccard similarity >= `threshold` and find the connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether that is the
    row's own id) for each input row. Other columns are ignored. Every link is verified on the full shingle sets.
    Identical sets are always linked, a pair at the threshold is linked with probability at least `recall`, and more
    similar pairs with higher probability. Tree nodes of up to `leaf_size` documents are compared exhaustively, and each
    task holds at most about twice `block_size` documents.

    A text with fewer than `shingle_size` words is a single shingle. A null or blank text has no shingles and is never
    linked. Rows with a null id are never linked and always kept. Rows that share an id are treated as one document with
    the links of all its texts. Empty input returns no rows.
    """
    forest = ChosenPathForest(threshold, recall, leaf_size)
    texts_df = select_document_texts(docs)
    signatures_df = materialize(_compute_minhash_signatures(texts_df, shingle_size))
    eligible_df = signatures_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    # Deduplicate identical shingle sets so that only one representative of each goes through the trees.
    grouped_by_set = eligible_df.groupBy("set_key", "n_shingles", "tokens")
    distinct_sets_df = materialize(
        grouped_by_set.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    representative_lookup = LookupTable.stored(
        distinct_sets_df.filter("copies > 1").select(
            "set_key", F.col("doc_id").alias("root")
        ),
        ["set_key"],
    )
    exact_edges_df = representative_lookup.join(eligible_df, "inner").select(
        "doc_id", "root"
    )

    candidates_df = materialize(
        forest.neighbourhoods(distinct_sets_df.select("doc_id", "n_shingles", "tokens"))
    )
    candidate_texts_df = LookupTable.stored(
        candidates_df.select("doc_id"), ["doc_id"]
    ).join(texts_df, "left_semi")
    near_edges_df = BlockComparator(
        materialize(candidate_texts_df.distinct()), threshold, shingle_size, block_size
    ).links(candidates_df)

    component_lookup = LookupTable.stored(
        connected_components(exact_edges_df.union(near_edges_df)), ["doc_id"]
    )
    return component_lookup.join(signatures_df.select("doc_id", "n_shingles")).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping one representative row per near-duplicate group with all its columns.

    If several rows share a kept id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups_df = find_near_duplicate_groups(docs, threshold, shingle_size).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids_df = (
        groups_df.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_lookup = LookupTable.computed(duplicate_ids_df, ["doc_id"])
    columns = [sql_name(name) for name in docs.columns]
    unique_df = duplicate_lookup.join(docs, "left_anti").select(columns)
    repeated_ids_df = duplicate_lookup.table.filter("kept").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    repeated_rows_df = LookupTable.stored(repeated_ids_df, ["doc_id"]).join(
        docs, "left_semi"
    )
    deduplicated_df = repeated_rows_df.groupBy("doc_id").agg(
        F.min_by(F.struct(columns), F.coalesce("text", F.lit(""))).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))
