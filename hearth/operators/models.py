"""Calling the caller's models from Spark: batch embedding and generation.

The model is loaded once per task by a loader function the caller passes in
(it must be importable or picklable on executors).  Text goes to the model in
Arrow batches; generation runs once per distinct prompt and keeps failures in
an error column instead of failing the job.  Spark may rerun a task, so
results are written out before they are reused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from hearth.session import make_importable

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]
Generator = Callable[[str], str]


def model_embed(df: DataFrame, text_col: str, load_encoder: Callable[[], Encoder], out_col: str = "embedding") -> DataFrame:
    """`df` with `out_col` (array<float>): the encoder's vector of each text."""
    make_importable(df.sparkSession)

    @pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder()
        for texts in batches:
            vectors = encoder(texts.fillna("").tolist())
            yield pd.Series([[float(x) for x in v] for v in vectors])

    return df.withColumn(out_col, embed(F.col(text_col)))


def model_generate(df: DataFrame, prompt_col: str, load_model: Callable[[], Generator]) -> DataFrame:
    """`df` with ``answer`` and ``error``: the model is called once per distinct prompt; a null prompt is an error."""
    make_importable(df.sparkSession)
    keyed = df.withColumn("_prompt_key", F.sha2(F.col(prompt_col), 256))
    prompts = keyed.select("_prompt_key", F.col(prompt_col).alias("_prompt")).where("_prompt_key is not null").dropDuplicates(["_prompt_key"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for pdf in batches:
            answers, errors = [], []
            for prompt in pdf["_prompt"]:
                try:
                    answers.append(model(prompt))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"_prompt_key": pdf["_prompt_key"], "answer": answers, "error": errors})

    answered = prompts.mapInPandas(run, "_prompt_key string, answer string, error string")
    out = keyed.join(answered, "_prompt_key", "left")
    return out.withColumn("error", F.when(F.col("_prompt_key").isNull(), F.lit("null prompt")).otherwise(F.col("error"))).drop("_prompt_key")
