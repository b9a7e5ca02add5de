"""Small test corpora and related helpers. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's  two\n\n lines,\r\n isn't it?  ",
    "no break em   space\u0085next 　 wide\x1cseparator\x00nul",
    "Straße İstanbul ΟΔΟΣ é ́x 😀 漢字かな 𝒳.",
    "a<|endoftext|> <|startoftext|>b  <|endoftext|>\n <|endoftext",
    "U.S. e.g., C++ 3.14 well-known!!! (x) 'll we'll \"q\" #$%&*",
]
# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row digest keeper score rank shard ids sketch spans length rejected_by".split()
)


def words(n_words, seed):
    rng = random.Random(seed)
    syllables = "ka to mi ren sol du pa ver li on est ba".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(n_words, seed):
    tokens = words(n_words, seed)
    return "\n".join(
        " ".join(tokens[i : i + 17]).capitalize() + "." for i in range(0, n_words, 17)
    )


def make_edge_case_rows():
    """Return rows with edge-case and long texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(70, 1),
                generate_prose(30_000, 2),
                "z" * 20_000,
            ]
        )
    )
    return [*rows, rows[4], (3, "another text"), (None, "no id"), (None, None)]


def make_df(spark, rows, schema, n_partitions=3):
    arrow_types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = {
        name: arrow_types[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def documents(spark, rows):
    """Build a (``doc_id``, ``text``) DataFrame with extra columns to test collisions and quoting."""
    docs = make_df(spark, rows, "doc_id bigint, text string")
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def encode_with_reference_tokenizer(tokenizer, texts):
    reference_tokenizer = Tokenizer.from_str(tokenizer.content)
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()
