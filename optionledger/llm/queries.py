"""Queries that run each operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, regexp_extract, sha2, size

from optionledger.llm.columns import with_fields
from optionledger.llm.exact_dedup import find_exact_duplicates, remove_white_space
from optionledger.llm.jaccard import JaccardJoin
from optionledger.llm.language import LanguageModel
from optionledger.llm.line_dedup import remove_repeated_lines
from optionledger.llm.mixing import mix, with_tokens_and_topic
from optionledger.llm.neighbours import nearest_neighbours
from optionledger.llm.pieces import PieceModel
from optionledger.llm.quality import QualityModel
from optionledger.llm.raking import Target
from optionledger.llm.tables import read_corpus_table, checkpoint_and_clean_shuffle
from optionledger.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from optionledger.operators.joins import lookup

# Sample half of the tokens, upweighting the smaller sources, languages and topics.
MIX_TARGETS = {
    "source": Target(exponent=0.5),
    "lang": Target(exponent=0.7),
    "topic": Target(exponent=0.5),
}
MIX_SHARE = 0.5

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return QualityModel.fit(
        docs, labels.filter(~_in_fold(1, of=3)), metadata=["n_chars"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_quality_model(docs, data_dir).score(
        docs.select("doc_id", "text", "n_chars")
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    model = PieceModel.load(model_file)
    return (
        read_corpus_table(spark, data_dir, "documents")
        .transform(with_fields, model.round_trip("text"))
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, returning each text and its removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one with an ID divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = docs.select(
        "doc_id", sha2(remove_white_space(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def sample_production_mix(docs: DataFrame) -> DataFrame:
    """Sample documents to match `MIX_TARGETS`. The result omits the text column."""
    doc_metadata = with_tokens_and_topic(docs).select(
        "doc_id", *MIX_TARGETS, "n_tokens"
    )
    return mix(checkpoint_and_clean_shuffle(doc_metadata), MIX_TARGETS, MIX_SHARE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    return sample_production_mix(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict the language and spans for all."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its URL path template.

    Pages are unlabelled. A page whose path ends in a document ID inherits that document's
    quality label.
    """
    doc_id = regexp_extract("url", r"^[^?#]*/(\d+)(\.html|/)?([?#]|$)", 1).try_cast(
        "bigint"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    labelled_pages = lookup(pages.withColumn("doc_id", doc_id), labels, ["doc_id"])
    return classify_urls(
        checkpoint_and_clean_shuffle(labelled_pages.drop("doc_id")), URL_RULES
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
