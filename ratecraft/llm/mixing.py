"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006. Each
document's sampling key is an exponential random variate divided by its quality. Within a source,
documents are selected in key order until their total size fills the target left after full epochs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    nanvl,
    pmod,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ratecraft.llm.columns import digest
from ratecraft.llm.joins import join_lookup
from ratecraft.operators.ordering import with_group_position
from ratecraft.runtime import materialize

LEAST_QUALITY, MOST_QUALITY = 1e-12, 1e12
HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class Mixture:
    """A per-source sampling plan, applied row by row to avoid sorting the texts."""

    sources: DataFrame  # source_id, source_size, target, epochs, last_key, n_last, n_last_taken
    ticket: Column  # source_id, size, key

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        size: Column,
        quality: Column,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
        content: Column | None = None,
    ) -> "Mixture":
        """Allocate a token `budget` (default: all tokens) by the `weight` of each `source`.

        `docs` must have `doc_id`, `source` and any columns that `size` and `quality` reference. Each
        source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others.
        Documents are never split, so a source misses its target by at most half a document.

        A null source is treated as a regular source. Sources with no positive weight or no tokens
        contribute nothing, and multiple weights for a source are summed. A null or negative size
        counts as 0, and a null or non-positive quality has the lowest priority. The sampling key is
        derived from `doc_id`, size and, if given, a hash of `content`. Rows tied at the cutoff key
        are selected individually, so duplicates and null ids don't overshoot the target. Empty input
        produces empty output.
        """
        sampling_entry = _sampling_entry(
            size, quality, lit(seed), lit(None) if content is None else content
        )
        entries = materialize(docs.select(inline(sampling_entry)))
        source_sizes = entries.groupBy("source_id").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
        source_weights = valid_weights.groupBy(_source_id()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = materialize(
            source_sizes.join(source_weights, "source_id", "left").fillna(
                {"weight": 0.0}
            )
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        sources = _with_token_targets(sources, budget, max_epochs).withColumn(
            "epochs", epochs
        )
        source_plans = sources.join(
            _find_cutoff_keys(entries, sources), "source_id", "left"
        )
        return cls(materialize(source_plans.drop("n_docs", "weight")), sampling_entry)

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Add or replace `size`, `source_size`, `target`, `n_copies` and `taken` (tokens sampled)."""
        row = col("row")
        for name in ("size", "source_size", "target", "n_copies"):
            row = row.withField(name, col(name))
        row = row.withField("taken", col("n_copies") * col("size"))
        return self._with_copies(docs).select(row.alias("row")).select("row.*")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of `docs` emitted unchanged once per planned copy."""
        copies = explode(array_repeat(lit(0), col("n_copies").cast("int")))
        return self._with_copies(docs).select("row", copies).select("row.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            struct("*").alias("row"), "doc_id", self.ticket.alias("ticket")
        )
        rows = rows.select("row", "doc_id", inline_outer("ticket"))
        rows = join_lookup(rows, self.sources, "source_id", "left").withColumn(
            "copy", lit(0)
        )
        needs_tiebreak = expr("0 < n_last_taken AND n_last_taken < n_last")
        if not self.sources.filter(needs_tiebreak).isEmpty():
            is_tied = (needs_tiebreak & expr("key = last_key")).eqNullSafe(True)
            tied_rows = with_group_position(
                rows.filter(is_tied), ["source_id"], [xxhash64(to_json("row"))]
            )
            ranked_ties = tied_rows.withColumn("copy", col("position")).select(
                rows.columns
            )
            rows = rows.filter(~is_tied).union(ranked_ties)
        is_sampled = expr("key < last_key OR key = last_key AND copy < n_last_taken")
        n_copies = coalesce("epochs", lit(0)) + when(is_sampled, 1).otherwise(0)
        return rows.withColumn("n_copies", n_copies)


def _sampling_entry(
    size: Column, quality: Column, seed: Column, content: Column
) -> Column:
    """Return a row's `source_id`, `size` and `key` in a one-element array, to evaluate them once."""

    def with_key(metrics: Column) -> Column:
        size = metrics["size"]
        quality = metrics["quality"]
        uniform = (
            pmod(xxhash64(seed, "doc_id", size, content), lit(HASH_RANGE)) + 0.5
        ) / HASH_RANGE
        clamped_quality = least(
            greatest(quality, lit(LEAST_QUALITY)), lit(MOST_QUALITY)
        )
        return struct(
            _source_id(),
            size.alias("size"),
            (-log(uniform) / clamped_quality).alias("key"),
        )

    metrics = struct(
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        nanvl(quality.cast("double"), lit(0.0)).alias("quality"),
    )
    return transform(array(metrics), with_key)


def _source_id() -> Column:
    return digest(col("source").cast("string")).alias("source_id")


def _with_token_targets(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Add each source's `target`, raising tokens per unit weight until uncapped sources fill the budget."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_uncapped = weight * tokens_per_weight < cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0).otherwise(cap)),
            F.sum(when(is_uncapped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_tokens_per_weight = (
            (total_tokens if budget is None else budget) - capped_tokens
        ) / uncapped_weight
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight
    return sources.withColumn(
        "target", least(weight * tokens_per_weight, cap.cast("double"))
    )


def _find_cutoff_keys(entries: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the key at which each source's cumulative size reaches the budget left after full epochs.

    The cumulative sum is computed over key bands first, then within the band containing the cutoff.
    Bands are evenly spaced on a log scale, where no quality distribution can concentrate the keys,
    so each pass handles roughly the square root of a source's document count.
    """
    remaining_budgets = sources.select(
        "source_id",
        (col("target") - col("epochs") * col("source_size")).alias("rest"),
        ceil(sqrt("n_docs") / 5).alias("resolution"),
    )
    banded_entries = join_lookup(
        entries, remaining_budgets.filter("rest > 0"), "source_id"
    ).withColumn("band", floor(log("key") * col("resolution")))
    cutoff_bands = _find_budget_cutoff(banded_entries, "band").selectExpr(
        "source_id", "band AS last_band", "rest"
    )
    cutoff_band_entries = join_lookup(
        banded_entries.drop("rest"), cutoff_bands, "source_id"
    ).filter("band = last_band")
    return _find_budget_cutoff(cutoff_band_entries, "key").selectExpr(
        "source_id",
        "key AS last_key",
        "n AS n_last",
        "floor(n * rest / size + 0.5D) AS n_last_taken",
    )


def _find_budget_cutoff(entries: DataFrame, order_col: str) -> DataFrame:
    """Find each source's `order_col` value whose `n` rows exhaust `rest`, with the `rest` before them."""
    aggregations = F.sum("size").alias("size"), count("*").alias("n")
    totals = entries.groupBy("source_id", "rest", order_col).agg(*aggregations)
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_id").orderBy(order_col)
    ) - col("size")
    return totals.withColumn("rest", col("rest") - preceding_size).filter(
        "0 < rest AND rest <= size"
    )
