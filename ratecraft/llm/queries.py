"""Predefined corpus jobs over the tables in a data directory, with SQL equivalents where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, xxhash64

from ratecraft.llm import inputs, quality_ranker, resampling, rule_ledger
from ratecraft.llm.chat import rotate_perspectives
from ratecraft.llm.columns import word_count
from ratecraft.llm.extraction import MainTextExtractor, sample_labelled_pages
from ratecraft.llm.inputs import read_table
from ratecraft.llm.jaccard_join import JaccardJoin
from ratecraft.llm.mixing import Mixture
from ratecraft.llm.packing import SequencePacker
from ratecraft.llm.pseudonyms import pseudonymize
from ratecraft.llm.toxicity import ToxicityClassifier
from ratecraft.runtime import materialize

TOXICITY_THRESHOLD = 0.3
N_TRAINING_PAGES = 100
END_OF_DOCUMENT_ID = 1


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from every speaker's perspective, with its training spans."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and report the round-trip and parity checks."""
    encoded = inputs.load_piece_tokenizer().encode(
        read_table(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip", "parity")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a pairwise ranker, holding out a third of the labelled data."""
    docs = quality_ranker.with_features(read_table(spark, data_dir, "documents"))
    docs = materialize(docs.select("doc_id", "features"))
    ranker = quality_ranker.fit_to_labels(
        docs, inputs.read_training_labels(spark, data_dir, "quality")
    )
    held_out = inputs.is_held_out("quality").alias("held_out")
    return ranker.score(docs).select("doc_id", held_out, "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin.index(read_table(spark, data_dir, "documents")).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture the size of the corpus."""
    text = col("text")
    metrics = word_count(text).alias("size"), inputs.plain_text_weight(text).alias(
        "quality"
    )
    docs = read_table(spark, data_dir, "documents")
    docs = materialize(
        docs.select("doc_id", "source", *metrics, xxhash64(text).alias("digest"))
    )
    weights = inputs.source_weights(docs)
    mixture = Mixture.plan(
        docs, weights, col("size"), col("quality"), content=col("digest")
    )
    return mixture.allocate(docs).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replaced values."""
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), inputs.get_pseudonym_secret(spark)
    )
    return docs.select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on pages that explicitly mark up their article."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    labelled = sample_labelled_pages(pages, N_TRAINING_PAGES, "page_id", "url")
    extracted = MainTextExtractor.fit(labelled).extract(pages)
    return extracted.select("page_id", "url", "text", "n_chars", "confidence")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail results under the base and latest policies."""
    ledger = materialize(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents"))
    )
    return rule_ledger.apply_policy(ledger, rule_ledger.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed",
        "policy_version",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each rule rejects and those the policy keeps with and without it."""
    return rule_ledger.ablate(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, holding out a quarter of the labelled data from training."""
    docs = read_table(spark, data_dir, "documents")
    classifier = ToxicityClassifier.fit(
        docs, inputs.read_training_labels(spark, data_dir, "toxic")
    )
    held_out = inputs.is_held_out("toxic").alias("held_out")
    return classifier.score(docs, TOXICITY_THRESHOLD).select(
        "doc_id", held_out, "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return their positions."""
    packer = SequencePacker()
    ids = inputs.load_word_tokenizer().ids(col("text"))
    chunks = packer.cut(
        read_table(spark, data_dir, "documents"), ids, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packer.pack(chunks.select("doc_id", "piece", "start", "length", checksum))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark texts and rank a 5% weighted sample."""
    docs = read_table(spark, data_dir, "documents")
    model = resampling.ImportanceModel.fit(
        docs, read_table(spark, data_dir, "benchmark")
    )
    scored = model.score(docs).select(
        "doc_id", "n_words", "n_features", "weight", "score"
    )
    return resampling.rank_top_percent(scored).drop("n_words")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM split)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
