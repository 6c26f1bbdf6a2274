"""Retrieval over uploaded documents: context assembly, chunk embedding and answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.models import Encoder, Generator, model_embed, model_generate
from hearth.operators.stored_index import SearchIndex, open_index, update_index
from hearth.operators.vectors import collect_queries, query_top_k
from hearth.plans.uploads import assemble_context, upload_doc_chunks
from hearth.session import work_dir


CHUNK_IDS = ["path", "chunk_no"]


def index_chunks(spark: SparkSession, folder: str, store: str, version: int, load_encoder: Callable[[], Encoder] | None = None) -> SearchIndex:
    """The index of the current upload chunks at `store`, brought up to date.

    With an encoder, each chunk's vector is kept too; only new and changed chunks are embedded.
    """
    chunks = upload_doc_chunks(spark, folder).select(*CHUNK_IDS, "n_tokens", "text")
    embed = (lambda changed: model_embed(changed, "text", load_encoder)) if load_encoder else None
    update_index(chunks, store, version, CHUNK_IDS, embed, keep_text=True)
    return open_index(spark, store, CHUNK_IDS)


def question_contexts(spark: SparkSession, folder: str, questions: DataFrame, k: int = 10, budget: int = 1000) -> DataFrame:
    """Per question, the best upload chunks by BM25 joined into a context within `budget` tokens."""
    return assemble_context(index_chunks(spark, folder, work_dir(spark, "chunk_index"), 1), questions, k, budget)


def embed_upload_chunks(spark: SparkSession, folder: str, load_encoder: Callable[[], Encoder]) -> DataFrame:
    """Embed every upload chunk with the caller's encoder and store the vectors."""
    index = index_chunks(spark, folder, work_dir(spark, "chunk_vectors"), 1, load_encoder)
    return index.documents.select(*CHUNK_IDS, "embedding")


def semantic_search(index: SearchIndex, questions: DataFrame, load_encoder: Callable[[], Encoder], k: int = 10) -> DataFrame:
    """(question_id, rank, path, chunk_no, score, text): the k chunks closest in meaning to each question.

    Chunk vectors come from the index; the encoder sees the questions alone.  Questions or chunks whose vector is
    all zeros match nothing.
    """
    asked = model_embed(questions.select("question_id", "text"), "text", load_encoder)
    chunks = index.documents.withColumn("chunk", F.to_json(F.struct(*CHUNK_IDS)))
    found = query_top_k(chunks.select("chunk", "embedding"), collect_queries(asked, "question_id", "embedding"), "chunk", "embedding", k, exclude_self=False)
    return found.join(chunks.select("chunk", *CHUNK_IDS, "text"), "chunk").select(
        F.col("query_id").alias("question_id"), "rank", *CHUNK_IDS, "score", "text"
    )


def answer_questions(spark: SparkSession, folder: str, questions: DataFrame, load_model: Callable[[], Generator]) -> DataFrame:
    """Answer each question from its assembled context, one model call per distinct prompt."""
    ctx = question_contexts(spark, folder, questions)
    prompts = questions.join(ctx, "question_id").select(
        "question_id",
        F.concat(F.lit("Answer from the context.\n\nContext:\n"), F.col("context"), F.lit("\n\nQuestion: "), F.col("text"), F.lit("\nAnswer:")).alias("prompt"),
    )
    answered = model_generate(prompts, "prompt", load_model)
    path = work_dir(spark, "answers")
    answered.write.parquet(path)
    return spark.read.parquet(path).select("question_id", "prompt", "answer", "error")
