"""Finding benchmark items inside documents, in built-in SQL functions only.

Windows about as long as the items are fingerprinted with SimHash and looked up in a Hamming index of the items. A hit
tells where in the document the item would begin, and the item's full length from there is compared with it exactly.
An edit can move a fingerprint beyond any radius, so the shingle at every word is also looked up among the items'
anchors, of which each passage that reaches the threshold holds one. The corpus is scanned but never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.literals import sql_name
from lintel.llm.simhash import (
    BLOCKS,
    block_flip_masks,
    build_hamming_index,
    compute_window_fingerprints,
    with_block_keys,
)
from lintel.llm.texts import select_document_texts, sanitize_utf8
from lintel.operators.lookup import LookupTable
from lintel.support.frames import with_columns_evaluated_once, union_by_name
from lintel.support.parallel import repartition_if_small
from lintel.support.storage import checkpoint

# An item's window is its length rounded down to one of these sizes, which are odd so that votes never tie.
WINDOW_SIZES = (1, 3, 5, 9, 13, 17, 21, 25, 29, 33, 41, 49, 57, 65)

# A document's windows start a third of the shortest item apart, but no further than this.
MAX_STRIDE = 8


@dataclass(frozen=True)
class SearchConfig:
    """Passages count from a weighted similarity of `threshold`. Fingerprints meet within `radius` bits.

    Each index is broadcast in parts of about `index_rows` entries, with one scan of the corpus for each part.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    index_rows: int = 2_000_000


def _document() -> Column:
    """A join key for the id. Where that is null the text stands in, so such rows do not share each other's matches."""
    stand_in = F.when(F.isnull("doc_id"), F.xxhash64(sanitize_utf8("text")))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), stand_in.alias("text_hash")
    ).alias("document")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingles(words: str, size: int) -> Column:
    """The distinct runs of `size` words in an array that has at least as many."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, size), " ")
        )
    )


def _select_window_size(length: Column, stride: int) -> Column:
    """The largest size of which a copy holds a whole window and the word after it, wherever the copy starts."""
    return F.array_max(
        F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size + stride <= length)
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "a benchmark")
    items = benchmark.select("item_id", _tokenize(sanitize_utf8("text")).alias("words"))
    items = items.filter(F.size("words") >= max(shingle_words, 2)).distinct()
    return checkpoint(items.withColumn("item_key", F.xxhash64("words")))


def _build_weighted_shingles(wordings: DataFrame, shingle_words: int) -> DataFrame:
    """Each wording's shingles with weight 1 / (1 + ln n), where n wordings hold the shingle, grouped by weight."""
    shingle = F.explode(_shingles("words", shingle_words)).alias("shingle")
    held = wordings.select("item_key", F.size("words").alias("length"), shingle)
    weights = held.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    by_weight = (
        LookupTable.computed(weights, ["shingle"])
        .join(held)
        .groupBy("item_key", "length", "weight")
    )
    by_item = by_weight.agg(F.collect_list("shingle").alias("shingles")).groupBy(
        "item_key", "length"
    )
    return by_item.agg(
        F.array_sort(F.collect_list(F.struct("weight", "shingles"))).alias("wanted")
    )


def _select_anchor_shingles(wanted: DataFrame, threshold: float) -> DataFrame:
    """The hashes of each item's heaviest shingles: so many that all the others together stay below `threshold`."""
    groups = wanted.select("item_key", "length", F.inline("wanted"))
    shingles = groups.select(
        "item_key", "length", "weight", F.explode("shingles").alias("shingle")
    )
    item = Window.partitionBy("item_key")
    share = F.sum("weight").over(
        item.orderBy("weight", F.length("shingle"), "shingle")
    ) / F.sum("weight").over(item)
    # The margin covers the rounding of similarities.
    needed = shingles.withColumn("share", share).filter(
        F.col("share") >= threshold - 1e-9
    )
    return needed.select("item_key", "length", F.xxhash64("shingle").alias("anchor"))


def _find_anchor_candidates(
    texts: DataFrame, wanted: DataFrame, search: SearchConfig
) -> DataFrame:
    """`document`, `item_key` and ranges from a `first` to a `last` start, which cover every passage with an anchor."""
    anchors = checkpoint(_select_anchor_shingles(wanted, search.threshold))
    size = search.shingle_words
    documents = with_columns_evaluated_once(
        repartition_if_small(texts, "doc_id").select(_document(), "text"),
        words=_tokenize(F.col("text")),
    )
    position = F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    ).alias("position")
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("position") + step) for step in range(size))
    )
    probes = (
        documents.select("document", "words", position)
        .withColumn("anchor", F.xxhash64(shingle))
        .drop("words")
    )
    parts = max(1, math.ceil(anchors.count() / search.index_rows))
    part_of = F.pmod("anchor", F.lit(parts))
    hits = union_by_name(
        probes.join(F.broadcast(anchors.filter(part_of == part)), "anchor")
        for part in range(parts)
    )
    nearby = hits.groupBy(
        "document", "item_key", F.expr("position div length").alias("stretch")
    )
    first = F.min(F.col("position") + size - F.col("length"))
    return nearby.agg(first.alias("first"), F.max("position").alias("last")).drop(
        "stretch"
    )


def _find_simhash_candidates(
    texts: DataFrame, wordings: DataFrame, search: SearchConfig
) -> DataFrame:
    """As `_anchored_candidates`, with the one start that the item would have wherever two windows lie close."""
    shortest = wordings.agg(F.min(F.size("words"))).first()[0] or 2
    stride = min((shortest + 1) // 3, MAX_STRIDE)
    sized = wordings.withColumn(
        "own_size", _select_window_size(F.size("words"), stride)
    )
    sizes = [
        size for (size,) in sized.select("own_size").distinct().collect()
    ] or WINDOW_SIZES[:1]
    # Items are indexed at every offset, so that documents need a window only once per stride.
    item_windows = checkpoint(
        compute_window_fingerprints(sized, sizes, 1).filter("size = own_size")
    )
    index = build_hamming_index(item_windows, search.radius).select(
        "block_key",
        "item_key",
        F.col("start").alias("offset"),
        F.col("fingerprint").alias("target"),
    )
    parts = max(
        1,
        math.ceil(
            item_windows.count()
            * BLOCKS
            * len(block_flip_masks(search.radius))
            / search.index_rows
        ),
    )
    documents = repartition_if_small(texts, "doc_id").select(
        _document(), _tokenize(F.col("text")).alias("words")
    )
    probes = with_block_keys(compute_window_fingerprints(documents, sizes, stride))
    part_of = F.pmod(F.xxhash64("item_key", "offset"), F.lit(parts))
    hits = union_by_name(
        probes.join(F.broadcast(index.filter(part_of == part)), "block_key")
        for part in range(parts)
    )
    close = hits.filter(F.expr("bit_count(fingerprint ^ target)") <= search.radius)
    start = F.col("start") - F.col("offset")
    return close.select(
        "document", "item_key", start.alias("first"), start.alias("last")
    ).distinct()


def _weighted_jaccard() -> Column:
    """Weighted Jaccard similarity of `found` and `wanted`. A shingle that is foreign to the item weighs 1."""

    def total(groups: str, weight: str) -> Column:
        return F.expr(
            f"aggregate({groups}, 0D, (so_far, entry) -> so_far + {weight} * size(entry.shingles))"
        )

    foreign = F.size("found") - total("common", "1")
    return total("common", "entry.weight") / (total("wanted", "entry.weight") + foreign)


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, wanted: DataFrame
) -> DataFrame:
    """For each start of a candidate, the document's `words` that the item would cover, and their `start`."""
    ranges = candidates.groupBy("document", "item_key").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")
    )
    lengths = LookupTable.stored(
        wanted.select("item_key", "length"), ["item_key"]
    ).join(ranges)
    place = F.struct("item_key", "length", "ranges")
    places = LookupTable.computed(
        lengths.groupBy("document").agg(F.collect_list(place).alias("places")),
        ["document"],
    )
    suspects = with_columns_evaluated_once(
        places.join(texts.select(_document(), "text"), "inner"),
        words=_tokenize(F.col("text")),
    )
    origins = F.array_distinct(
        F.flatten(
            F.transform("ranges", lambda own: F.sequence(own["first"], own["last"]))
        )
    )
    placed = suspects.select("document", "words", F.inline("places")).withColumn(
        "origin", F.explode(origins)
    )
    start = F.greatest("origin", F.lit(0))
    words = F.slice("words", start + 1, F.col("origin") + F.col("length") - start)
    return placed.select(
        "document", "item_key", start.alias("start"), words.alias("words")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    """`benchmark_matches`, with the key `document` in place of the id."""
    texts = select_document_texts(docs)
    items = _prepare_benchmark_items(benchmark, search.shingle_words)
    wordings = items.select("item_key", "words").distinct()
    wanted = LookupTable.computed(
        _build_weighted_shingles(wordings, search.shingle_words), ["item_key"]
    )
    candidates = union_by_name(
        [
            _find_simhash_candidates(texts, wordings, search),
            _find_anchor_candidates(texts, wanted.table, search),
        ]
    )
    passages = _extract_passages(texts, candidates, wanted.table)
    passages = wanted.join(passages.filter(F.size("words") >= search.shingle_words))
    shingled = with_columns_evaluated_once(
        passages, found=_shingles("words", search.shingle_words)
    )
    common = F.transform(
        "wanted",
        lambda own: own.withField(
            "shingles", F.array_intersect("found", own["shingles"])
        ),
    )
    compared = with_columns_evaluated_once(shingled, common=common)
    scored = compared.withColumns(
        {
            "similarity": F.round(_weighted_jaccard(), 9),
            "end": F.col("start") + F.size("words"),
        }
    )
    names = LookupTable.stored(items.select("item_key", "item_id"), ["item_key"])
    confirmed = names.join(
        scored.filter(F.col("similarity") >= search.threshold)
    ).groupBy("document", "item_id")
    best = F.min_by(
        F.struct("similarity", "start", "end"),
        F.struct(-F.col("similarity"), "start", "end"),
    )
    return confirmed.agg(best.alias("best")).select("document", "item_id", "best.*")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """The best passage of each document for each benchmark item that it holds.

    Returns `doc_id`, `item_id`, `similarity`, and the passage's `start` and `end` in words from 0. Words are runs of
    letters and digits, in lower case, and every passage of the item's length that reaches the threshold is found.
    Wording that many items share weighs less in the similarity. Of equally good passages the first is reported.

    Null texts and items shorter than a shingle match nothing. Rows with the same `doc_id` are one document, as are rows
    with a null id and the same text. Repeated items count once, other columns are ignored, and an empty table on either
    side gives no rows.
    """
    return _find_matches(docs, benchmark, search).select(
        "document.doc_id", "item_id", "similarity", "start", "end"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """For each row of `docs`: `doc_id`, `contaminated`, `n_items`, and the closest `item_id` with its `similarity`.

    A clean document has no item and similarity 0. Ties go to the smaller item. See `benchmark_matches` for odd rows.
    """
    found = (
        _find_matches(docs, benchmark, search)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    marked = LookupTable.computed(found, ["document"]).join(
        docs.select(_document(), "doc_id")
    )
    flagged = marked.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )
    return flagged.fillna({"n_items": 0, "similarity": 0.0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """The rows of `docs`, with all their columns, whose document holds no benchmark item."""
    found = LookupTable.computed(
        _find_matches(docs, benchmark, search).select("document").distinct(),
        ["document"],
    )
    packed = docs.select(
        _document(), F.struct(*map(sql_name, docs.columns)).alias("row")
    )
    return found.join(packed, "left_anti").select("row.*")
