"""Predefined corpus jobs. Each applies one operator to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.folders import Folder
from valence.llm.chat import format_conversations
from valence.llm.conversation_repair import repair_conversations, repaired_turns
from valence.llm.embedding_dedup import CosineSearchConfig, find_similar_vectors
from valence.llm.exact_dedup import find_exact_duplicates
from valence.llm.licenses import scan_licenses
from valence.llm.mixing import plan_mix
from valence.llm.near_dedup import NearDuplicateConfig, find_near_duplicates
from valence.llm.packing import pack_documents
from valence.llm.personal_data import BASE_KINDS, find_personal_data
from valence.llm.spelling import group_spellings, word_occurrences
from valence.llm.token_files import read_token_files, write_token_files
from valence.llm.tokenizing import tokenizer_file
from valence.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from valence.llm.url_filter import Rule, classify_urls
from valence.scratch import new_scratch_path
from valence.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
MIX = {"weights": (3, 1, 2), "budget_ratio": 1.5, "max_epochs": 2}
SEQUENCES = {"capacity": 2048, "end_id": 0}
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
BASE_NOTICES = ("mit license", "apache license", "general public license")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 25% holdout set."""
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    Columns: ``doc_id``; ``held_out``, true for the 25% whose labels are reserved for evaluation;
    ``score``, from 0 to 1; ``predicted``, 1 for a score of 0.3 or more.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir), TOXICITY_THRESHOLD
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity of at least 0.93.

    Columns: ``vec_id``; ``n_links``, the number of direct neighbours; ``component_id``, the
    smallest id in the connected component; ``kept``, whether the vector has that id.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_similar_vectors(embeddings, CosineSearchConfig(threshold=0.93))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mix 1.5 times the size of the corpus.

    Sources are weighted 3, 1, 2, 3, ... in name order, and no document is used more than twice.
    Columns: ``doc_id``; ``size``, its word count; ``source_size`` and ``target``, the available and
    target word counts of its source; ``taken``, the number of words it contributes to the mix.
    """
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 tokens and return their positions.

    Columns, per piece: ``doc_id``; ``piece``, zero-based; ``start``, its token offset in the
    document; ``length``; ``ids_crc32``; ``sequence_id``; ``offset``, its position in that sequence.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_file(WORD_TOKENIZER), **SEQUENCES, with_ids=False
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for the case of A to Z; the one with the largest id stays.

    Columns: ``doc_id``; ``keep_id``, the id that stays; ``group_size``; ``kept``; ``text_sha256``,
    the digest of the lower-cased text.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, keep="largest").drop("row_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.8 on four-word shingles.

    Columns: ``doc_id``; ``n_shingles``, its distinct shingle count; ``component_id``, the smallest
    id in the connected component; ``kept``, whether the document has that id.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, NearDuplicateConfig(shingle_words=4, threshold=0.8)
    ).drop("row_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the personal data in each document.

    Columns: ``doc_id``; ``n_email, n_ip, n_card, n_phone``; ``spans``, a comma-separated list of
    all spans as ``kind:start:end``; ``base_sha256``, the digest of that list excluding secrets and
    identifiers discovered from context; ``n_spans``, the total span count.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    A trailing number in the path is the page's document id. The tree is trained on pages whose
    document is labelled; a page counts as bad if its document is low quality or toxic.
    Columns: ``page_id, host, path``; ``rule``, the longest matching rule; ``verdict``; the path's
    ``template`` and its ``purity``, the smoothed fraction of bad pages.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(?:\.html?|/)?(?:[?#]|$)", 1
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 0 OR toxic = 1) AS is_bad")
    )
    url_to_doc = pages.select(
        "url", url_doc_id.try_cast("long").alias("doc_id")
    ).distinct()
    return classify_urls(pages, url_to_doc.join(doc_labels, "doc_id"), URL_RULES)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and tokenize each conversation, with a loss mask selecting the assistant's turns.

    Columns: ``conv_id``; ``part``, 0 unless a very long conversation is split; the rendered
    ``text``; its ``input_ids``; ``loss_mask``, true for the tokens to train on; ``first_token``,
    the part's offset within the conversation's ``n_tokens``.
    """
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, tokenizer_file(BYTE_TOKENIZER))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as compressed token files and read them back as an index.

    Columns: ``doc_id``; ``start``, its global token offset; ``n_tokens``, including the end token
    (id 2); ``ids_crc32``. Successive runs write to ``tokens/1``, ``tokens/2`` and so on in the
    output directory, so files that a training job may still be reading are never overwritten.
    """
    runs = Folder(
        spark,
        f"{output_dir}/tokens" if output_dir else new_scratch_path(spark, "tokens"),
    )
    path = f"{runs.path}/{1 + max(map(int, filter(str.isdecimal, runs.entries())), default=0)}"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_file(BYTE_TOKENIZER), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and score how much they restrict reuse.

    The base notices are "MIT license", "Apache license" and "general public license".
    Columns: ``doc_id``; ``n_words``; ``n_base``, the number of base notice matches; ``first_word``
    and ``last_word``, the start positions of the first and last match; ``base_labels`` and all
    ``labels``, comma-separated; ``score``, from 0 (unrestricted) to 1 (all rights reserved).
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words with at least five letters and three occurrences to their canonical spelling.

    Columns: ``word``; ``form``, the most frequent word at edit distance 1, if at least twice as
    frequent; ``root``, the end of the ``form`` chain; the counts ``n``, ``n_near`` and ``form_n``.
    """
    return group_spellings(
        word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blank and duplicate turns from conversations and enforce a valid role order.

    Columns: ``conv_id``; ``turn``, zero-based and contiguous; ``role``; ``text``.
    """
    return repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )
