"""Helpers to build small test corpora. All text is synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.tokenization import Vocabulary

WORDS = [
    "".join(syllables)
    for syllables in product(("ba", "ke", "lo", "mi", "ru", "zé", "ti", "vo"), repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12 + 34 = 46",
    "  Two  spaces,\ttabs \n\n and\r\nends\n\n\n",
    "it's\xa0 \xa0hard   to　say \x85 \x1c \x00 é ́ İΣΑΣ ß",
    "数据处理 😀😀 <|endoftext|> привет мир",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key rank line place kept others version hash score start length offset ids n_tokens queue block shard
    label term tokens slots width names template fingerprint component_id rejected lang_pred main_text task""".split()


def prose(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' own."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def encode_texts(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    """Tokenize each text without chunking and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]
