"""Token counts of documents, for budgets and for sorting out texts that are too long."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import with_text_columns
from fareline.llm.tokenizer import encoder_for, read_tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Add the number of tokens of each whole text, without returning the ids themselves.

    Arrow functions encode batches of about equal bytes. Texts are split where no token
    can cross, so a long text costs no more memory than many short ones. ``tokenizer`` is
    the path of a ``tokenizers`` JSON file that the driver can read; special strings inside
    texts are handled as that file says.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens);
    input columns of these names give way. Rows are neither dropped nor merged; a null or
    empty text has 0 bytes and 0 tokens; an empty table gives an empty table.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def prepare():
        encoder = encoder_for(definition.value)
        return lambda texts: [pa.array(encoder.count(texts))]

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"))
    kept = [c for c in (docs.columns if keep is None else keep) if c != "n_bytes"] + ["n_bytes"]
    counted = with_text_columns(sized, text, [T.StructField("n_tokens", T.LongType())], prepare,
                                keep=kept, slice_bytes=4 << 20)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
