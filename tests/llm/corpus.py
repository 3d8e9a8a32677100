"""Small test corpora. All texts are synthetic, including any credentials they contain."""

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or intermediate columns, plus one needing quoting.
CONFLICTING_COLUMNS = (
    "kept n_words Size fields row secrets licenses token_ids copies hash word bits shard score"
    " component_id original held_out a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "TWO\twords\n",
    "no\xa0break here \x1c\x85 nor\x00here \x01",
    "Éé ß İ ſ K 日本語 😀 é ΟΔΟΣ. It's 12,5 <|endoftext|> they'll.",
    "a " * 300,
    "x" * 70_000,
    "same line\nsame line\n\n \n \nsame line\r\nsame line # * | < >",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na pé ro su ti".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words of one to four syllables. Different seeds rarely share word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Build (doc_id, text, source) rows with nulls in each column, very long text and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        *extra_texts,
        generate_text(60_000, 0),
        *(generate_text(40, seed) for seed in range(1, 30)),
    ]
    sources = ["web", None, "Books", "ñews", "web"]
    rows = [
        (3 * index - 6, text, sources[index % 5]) for index, text in enumerate(texts)
    ]
    return [*rows, rows[-1], rows[-1], (None, generate_text(30, 99), "web")]


def write_table(data_dir: Path, name: str, table: pa.Table, n_files: int = 3) -> str:
    """Append ``CONFLICTING_COLUMNS``, write ``n_files`` Parquet files and return ``data_dir``."""
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array([column] * len(table), pa.string())
        )
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for file_index in range(n_files):
        rows = table.take(pa.array(range(file_index, len(table), n_files), pa.int64()))
        pq.write_table(rows, data_dir / f"{name}.parquet" / f"{file_index}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: Sequence[tuple], n_files: int = 3) -> str:
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, source in rows
    ]
    return write_table(
        data_dir, "documents", pa.Table.from_pylist(records, DOCUMENTS), n_files
    )


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def read_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
