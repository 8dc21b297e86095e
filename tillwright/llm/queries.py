"""Jobs over the tables of a folder: each applies one operator to a whole table.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the folder holds
``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import fingerprints, mixing
from tillwright.llm.decontamination import contained_items
from tillwright.llm.main_text import extract_main_text
from tillwright.llm.minmax import near_duplicates
from tillwright.llm.ordering import in_order
from tillwright.llm.quality import classify_quality
from tillwright.llm.repeated_paragraphs import drop_repeated_paragraphs
from tillwright.llm.repeated_passages import cut_repeated_passages
from tillwright.llm.similar_documents import similar_documents
from tillwright.llm.tokens import count_tokens, read_vocabulary
from tillwright.llm.whitening import whiten
from tillwright.session import materialize

#: The longest text in tokens that a model reads at once.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixed_documents(_table(spark, tables_dir, "documents"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: sizes are in words. Sources in order of
    their code points, null last, weigh 3, 1, 2 and so on; together they give half again as
    many words as there are, and none more than twice its own."""
    sizes = materialize(docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), ((F.col("row_no") - 1) % 3 + 1).cast("int"))
    sources = materialize(in_order(sources, [F.col("source").asc_nulls_last()]).withColumn("weight", weight), "weights")
    targets = materialize(mixing.capped_targets(sources, share=1.5, most=2.0), "targets")
    taken = mixing.mix_sources(sizes, targets, block=1024).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    goals = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sizes.join(goals, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents nine tenths of whose three-word shingles agree."""
    return similar_documents(_table(spark, tables_dir, "documents"), threshold="0.9", words=3)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is clean, and whether to keep it."""
    return classify_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter is replaced by
    the start of the next document, with their likeness: how well a fingerprint survives
    an edit, against how alike neighbours are by chance."""
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = _table(spark, tables_dir, "documents").select("doc_id", text)
    placed = materialize(in_order(docs.select("doc_id", F.length("text").alias("n_chars")), [F.col("doc_id")]), "order")
    rows = placed.count()
    before = placed.select(
        F.col("doc_id").alias("owner"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"), (F.col("row_no") % rows + 1).alias("row_no")
    )
    loans = docs.join(placed.select("doc_id", "row_no").join(before, "row_no"), "doc_id").select(
        F.col("owner").alias("doc_id"),
        "quarter",
        F.substr("text", F.lit(1), F.col("quarter")).alias("loan"),
        fingerprints.gram_hashes(fingerprints.selected_grams(F.col("text"))).alias("next"),
    )
    length = F.length("text")
    edited = F.concat(F.substr("text", F.lit(1), length - F.col("quarter")), F.col("loan"))
    marked = docs.join(loans, "doc_id").select("doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next")
    marked = marked.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "next",
        # As elements of an array the fingerprints are computed once for all columns below.
        F.explode(
            F.array(F.struct(*[fingerprints.selected_grams(F.col(c)).alias(c) for c in ("text", "edited")]))
        ).alias("kept"),
    )
    own = fingerprints.gram_hashes(F.col("kept.text"))
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("kept.text")).alias("fingerprint"),
        fingerprints.as_text(F.col("kept.edited")).alias("edited_fingerprint"),
        fingerprints.likeness(own, fingerprints.gram_hashes(F.col("kept.edited"))).alias("near_edited"),
        fingerprints.likeness(own, F.col("next")).alias("near_next"),
    )


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = cut_repeated_passages(_table(spark, tables_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def paragraph_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the paragraphs that nearly repeat an earlier one."""
    return drop_repeated_paragraphs(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed what a model reads at once."""
    counted = count_tokens(_table(spark, tables_dir, "documents"), read_vocabulary())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def minhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents four fifths of whose four-word shingles agree, and which document stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"), threshold="0.8", words=4)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most, scaled to variance 1."""
    return whiten(_table(spark, tables_dir, "embeddings"), most=8)
