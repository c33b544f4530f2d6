"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size grows with the text, and all sketches sample the same shingles. The union of sketches is
therefore the sketch of the union, and containment of a short text in a long one is estimated without
bias (Broder, 1997; Irber et al., "Lightweight compositional analysis of metagenomes", 2022).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ratecraft.llm.columns import digest, let, words
from ratecraft.llm.successors import with_successors
from ratecraft.operators.joins import lookup_join
from ratecraft.runtime import materialize

MAX_HASH = (1 << 63) - 1
# At this scale, 99.9% of 14-word texts have a non-empty sketch.
SHORT_TEXT_SCALE = 2


@dataclass(frozen=True)
class ScaledSketcher:
    """A sketcher that samples one in `scale` shingles, each of `width` lowercased words."""

    scale: int = 8
    width: int = 5

    def __post_init__(self):
        if self.scale < 1 or self.width < 1:
            raise ValueError("The scale and the width must be at least 1.")

    def sketch(self, text: Column) -> Column:
        """Return the sampled shingle hashes of the full text, deduplicated and sorted ascending.

        A text with fewer than `width` words forms a single shingle. The sketch is empty for null or
        blank text, and may be empty for short text.
        """

        def hash_shingles(hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                window = (get(hashes, start + offset) for offset in range(self.width))
                return shiftrightunsigned(xxhash64(*window), 1)

            starts = sequence(lit(0), greatest(size(hashes) - self.width, lit(0)))
            return when(size(hashes) > 0, transform(starts, hash_shingle_at)).otherwise(
                array()
            )

        hashes = transform(words(lower(text)), lambda word: xxhash64(word))
        return sort_array(array_distinct(self.thin(let(hashes, hash_shingles))))

    def thin(self, sketch: Column) -> Column:
        """Downsample a finer-scale sketch to this scale without rereading the text."""
        return F.filter(sketch, lambda hash: hash <= MAX_HASH // self.scale)

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add or replace `{prefix}sketch` and its string form, `{prefix}fingerprint`.

        The fingerprint lists the hashes in hexadecimal. For an empty sketch it is "=" followed by a
        digest of the text, so short texts remain distinguishable. Identical texts get identical
        results, null is treated as empty, and rows are processed independently.
        """
        text = coalesce(col(text_col), lit(""))
        sketch = col(f"{prefix}sketch")
        hex_hashes = array_join(transform(sketch, lambda hash: F.hex(hash)), " ")
        fingerprint = when(size(sketch) > 0, hex_hashes).otherwise(
            concat(lit("="), F.hex(digest(text)))
        )
        sketched = docs.withColumn(f"{prefix}sketch", self.sketch(text))
        return sketched.withColumn(f"{prefix}fingerprint", fingerprint)

    def compare_with_next(self, docs: DataFrame) -> DataFrame:
        """Fingerprint each document and add `near_next`, its estimated containment in the next.

        Expects `doc_id` and `text`. Row order is defined by `with_successors`, and the estimate by
        `estimate_containment`. The output also includes `next_text`.
        """
        paired = with_successors(
            docs, self.fingerprint, "text", "sketch", "fingerprint"
        )
        return paired.withColumn("near_next", estimate_containment("next_"))

    def merge_all(self, docs: DataFrame) -> DataFrame:
        """Return the sketch of the whole corpus, one row per `hash` since its size is unbounded."""
        return docs.select(explode(self.sketch(col("text"))).alias("hash")).distinct()

    def containment_in(self, docs: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
        """Estimate each document's containment in a corpus sketch produced by `merge_all`.

        Returns `doc_id`, `n_hashes` and `containment`, which is null for an empty sketch. Rows with
        the same `doc_id`, including null, are treated as one document.
        """
        hashes = docs.select(
            "doc_id", explode_outer(self.sketch(col("text"))).alias("hash")
        )
        corpus_hashes = materialize(
            corpus_sketch.select("hash", lit(True).alias("found"))
        )
        joined = lookup_join(
            materialize(hashes.distinct()), corpus_hashes, "hash", "left"
        )
        return joined.groupBy("doc_id").agg(
            count("hash").alias("n_hashes"),
            try_divide(count("found"), count("hash")).alias("containment"),
        )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if `query` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_containment(prefix: str) -> Column:
    """Estimate the containment of a fingerprinted row's `sketch` in its `{prefix}sketch`.

    Returns 1 if the fingerprints match. Otherwise, an empty `sketch` gives 0.
    """
    estimate = coalesce(containment(col("sketch"), col(f"{prefix}sketch")), lit(0.0))
    return when(col("fingerprint") == col(f"{prefix}fingerprint"), 1.0).otherwise(
        estimate
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity; null if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(array_union(left, right)))
