"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kvflow.session import create_local_df

_TEXT, _LONG = pa.string(), pa.int64()

COLUMNS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "conversations": {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT},
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key kept spans score hash slot bits block fingerprint component_id level text_hash "
    "n_bytes n_words item_ids host line words place gaps section part token_ids toxic _0 _salt a.b "
    "tree index width digest path given rank item"
).split()

PASSAGE = (
    "which of the seven rivers runs north past the old mill and into the grey lake"
)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze"),
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build tables with nulls, empty and very long texts, ties, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "two words",
        "12 34 ?! #*$%&|<>",
        "a a a a a a a\na a a a a a a\n\n\n \n \nb",
        "Ünï çödé \u00a0 İß ΣΑΣ 漢字かな \U0001f600\U00010400 \x00 \ufeff \x1c\x85\u2028 end",
        "x" * 30_000,
        generate_text("long", 150_000),
        (generate_text("twice", 20_000) + "\n") * 2,
        f"{generate_text(1, 60)} é\U0001f600 {PASSAGE.upper().replace(' ', ',  ')}! {generate_text(2, 60)}",
        f"{generate_text(3, 60)} \U0001f600 token = 'abcdef0123456789abcdef' AKIA{'Q7' * 8} {generate_text(4, 9)}",
        *[generate_text(5, 400)] * 3,
        generate_text(5, 400) + " more",
        *(
            f"{generate_text(seed, 80)}\nRead more on page {seed}"
            for seed in range(10, 40)
        ),
    ]
    documents = [(doc_id, text, "aa", "site") for doc_id, text in enumerate(texts)]
    documents += [
        (100, generate_text(100, 70), None, None),
        *[(101, generate_text(101, 70), "bb", "other")] * 2,
        (102, generate_text(102, 70), "bb", "other"),
        (102, generate_text(103, 70), "bb", None),
        (None, generate_text(104, 70), "aa", "site"),
        (None, generate_text(100, 70), None, "site"),
        (-(2**63), generate_text(105, 70), "aa", "site"),
    ]
    return {
        "documents": [
            (*row, None if row[1] is None else len(row[1])) for row in documents
        ],
        "labels": [
            (0, 1),
            (1, 0),
            (3, None),
            (None, 1),
            (101, 1),
            (101, 0),
            (102, 0),
            (999, 1),
        ],
        "benchmark": [
            *[(10, PASSAGE)] * 2,
            (9, f"Q: {PASSAGE}?"),
            (9, "Two, words"),
            (None, "one"),
            (3, None),
            (4, "?!"),
        ],
        "conversations": [
            (1, 1, "assistant", "hello \U0001f600"),
            (1, 0, "user", None),
            *[(1, 2, "assistant", "</s>")] * 2,
            (1, None, None, "[INST]"),
            (2, 0, "tool[SAYS]", "<\\/s> \\"),
            (2, 0, "assistant", "y" * 200_000),
            (None, 5, "system", ""),
        ],
    }


def write_corpus(folder, **tables) -> str:
    """Write all four tables as Parquet. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        arrays = pa.array(tables.get(name, []), pa.struct(columns)).flatten()
        pq.write_table(
            pa.table(arrays, names=list(columns)), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def stored(folder, table_name, *columns) -> list[tuple]:
    table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns or COLUMNS[table_name])
    )
    return list(zip(*table.to_pydict().values()))


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
