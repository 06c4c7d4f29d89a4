"""Turns raw documents into token ids for training, in five stages.

Each stage takes all documents that the one before it kept.  Its result is
written as a table and read again, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.llm import byte_bpe, decontaminate, language_id, secrets, simhash
from pricefence.operators.joins import join_small
from pricefence.sources.storage import materialize, run_folder

# Rows of a counted list of decisions that may be sent to every task.
BROADCAST_ROWS = 1_000_000


def _unused(docs: DataFrame, name: str) -> str:
    """`name`, longer where a column of `docs` has it."""
    while name in docs.columns:
        name += "_"
    return name


def _by_text(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a digest of each text, by which decisions about texts find their rows, whatever the ids."""
    digest = _unused(docs, "text_digest")
    return docs.withColumn(digest, F.md5("text")), digest


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go.

    Where no row has a language to learn from, all texts with a letter stay.
    """
    model = language_id.learn_languages(docs.where(~language_id.held_out("doc_id")))
    if not model.languages:
        return docs.where(language_id.has_letter("text"))
    guess = language_id.predict_language(spark, model, "text")
    return docs.where(guess["lang"] != language_id.UNDETERMINED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates; one without an id only stays if none has one.

    Rows are numbered and stored, so equal rows and rows without an id are told apart.
    """
    row = _unused(docs, "row")
    path = f"{run_folder(spark, 'numbered')}/documents"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    found = simhash.near_duplicates(stored.select(row, "text"), row).select(F.col("doc_id").alias(row), "component_id")
    groups, n_groups = materialize(found.join(found.groupBy("component_id").count().where("count > 1"), "component_id"), "groups")
    members = join_small(stored.select(row, F.col("doc_id").alias("id")), groups, n_groups, BROADCAST_ROWS, row)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row))[row].alias(row))
    rejected, n = materialize(members.select(row).join(first, row, "left_anti"), "near_duplicates")
    return join_small(stored, rejected, n, BROADCAST_ROWS, row, "left_anti").select(*docs.columns)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    marked, digest = _by_text(docs)
    copies, n = materialize(decontaminate.find_benchmark_copies(marked, benchmark, digest).select(digest).distinct(), "contaminated")
    return join_small(marked, copies, n, BROADCAST_ROWS, digest, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts; n_chars, if there is one, follows the text."""
    marked, digest = _by_text(docs)
    spans = _unused(docs, "secret_spans")
    found = secrets.find_secrets(marked, digest).where(F.size("spans") > 0).select(digest, F.col("spans").alias(spans))
    found, n = materialize(found.dropDuplicates([digest]), "secrets")
    marked = join_small(marked, found, n, BROADCAST_ROWS // 10, digest, "left")
    hidden = marked.where(F.col(spans).isNotNull()).withColumn("text", secrets.redact("text", spans))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where(F.col(spans).isNull()).unionByName(hidden).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text that they decode to."""
    encoded = byte_bpe.encode_and_decode(docs, byte_bpe.share_ranks(spark))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("text_sha256"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_copies),
    ("secret scan", redact_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, table, tables_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
