"""Apply a text model to a column of prompts. This is the only step that runs Python per row."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Any function from a prompt to a reply. It runs on the executors, so it must be picklable.
TextModel = Callable[[str], str]


def generate_text(
    df: DataFrame,
    model: TextModel,
    prompt_column: str = "prompt",
    workers: int | None = None,
    calls_per_second: float | None = None,
) -> DataFrame:
    """Add the model's ``reply`` to each row, recording exceptions in ``failed`` and ``error_text``.

    Null prompts are skipped. ``workers`` sets the number of partitions, which share the
    ``calls_per_second`` rate limit. Spark may retry a task, so a prompt can be sent more than
    once; materialize the result before reusing it.
    """
    if calls_per_second and not workers:
        raise ValueError("a rate limit needs the number of workers that share it")
    min_interval = workers / calls_per_second if calls_per_second else 0.0

    @F.pandas_udf("reply string, error_text string")
    def generate_replies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def call_model(prompt: str | None) -> tuple[str | None, str | None]:
            if pd.isna(prompt):
                return None, None
            next_call_at = time.monotonic() + min_interval
            try:
                reply = model(prompt)
                if not isinstance(reply, str):
                    raise TypeError(
                        f"the model returned {type(reply).__name__}, not text"
                    )
                # Catch invalid Unicode here so that it fails this row, not the Arrow conversion.
                return reply.encode().decode(), None
            except Exception as error:
                return (
                    None,
                    f"{type(error).__name__}: {error}".encode(
                        errors="replace"
                    ).decode(),
                )
            finally:
                if min_interval:
                    time.sleep(max(0.0, next_call_at - time.monotonic()))

        for prompts in batches:
            yield pd.DataFrame(
                map(call_model, prompts), columns=["reply", "error_text"], dtype=object
            )

    partitioned = df.repartition(workers) if workers else df
    # Mark the UDF as nondeterministic so that the optimizer does not duplicate the call.
    with_replies = partitioned.withColumn(
        "_answer", generate_replies.asNondeterministic()(prompt_column)
    )
    return with_replies.selectExpr(
        "* EXCEPT (_answer)",
        "_answer.reply",
        "_answer.error_text IS NOT NULL AS failed",
        "_answer.error_text",
    )
