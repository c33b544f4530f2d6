"""From raw documents to training tokens: filter, deduplicate, pseudonymise, mix and encode.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from ratecraft.llm import inputs, quality_ranker
from ratecraft.llm.columns import word_count
from ratecraft.llm.jaccard_join import JaccardJoin
from ratecraft.llm.mixing import Mixture
from ratecraft.llm.pseudonyms import pseudonymize_text
from ratecraft.runtime import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects.

    Null text is treated as empty, and duplicate rows get the same prediction. All rows are kept
    unless the labels in `sf_dir` include both a positive and a negative example from `docs`.
    """
    features_df = quality_ranker.with_features(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    labels = inputs.read_training_labels(spark, sf_dir, "quality")
    ranker = quality_ranker.fit_to_labels(
        materialize(features_df.select("doc_id", "features")), labels
    )
    return ranker.score(features_df).filter("predicted = 1").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Rows without words are all kept."""
    return JaccardJoin.index(docs).keep_one_per_group(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise personal data in the text column, preserving rows, text lengths and nulls."""
    return docs.withColumn(
        "text", pseudonymize_text(col("text"), inputs.get_pseudonym_secret(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so each source, including null, has its target share of words.

    Duplicate rows and rows without an id are sampled independently. Null text counts as zero words.
    """
    text = col("text")
    weights = inputs.source_weights(docs)
    size = word_count(text)
    quality = inputs.plain_text_weight(text)
    return Mixture.plan(docs, weights, size, quality, content=xxhash64(text)).sample(
        docs
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids; null and empty texts produce no tokens."""
    encoded = inputs.load_piece_tokenizer().encode(docs)
    return encoded.select("doc_id", "source", "ids", "n_tokens", "round_trip", "parity")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("piece_tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
