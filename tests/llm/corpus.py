"""Small test corpora. All texts, credentials and personal data are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Null, empty, whitespace, control characters, non-Latin scripts, duplicates and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "\x00\x1f\x7f\x85\xa0 ",
    "Ünïcödé İ 𝔘 😀 漢字 русский",
    "same words twice",
    "same words twice",
    "x" * 100_000,
    " ".join(f"w{number}" for number in range(30_000)),
]

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def documents(spark, texts):
    """Create a DataFrame with ``doc_id`` (the list index) and ``text`` columns."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def collect_in_id_order(df, column):
    """Collect one column as a list, sorted by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[column].to_pylist()


def read_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def write_corpus(folder, **tables):
    """Write all five tables from dict rows. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_prose(rng, num_words):
    """Generate text that mixes random pseudo-words with stop words."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

    def random_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that".split())
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(random_word() for _ in range(num_words))


def generate_random_sequences(fragments, count, max_length, seed=0):
    """Generate random concatenations of fragments to exercise their boundary combinations."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]
