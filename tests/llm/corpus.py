"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import regex
import tokenizers

from tillroll.llm.tokenizer import tokenizer_path

SYLLABLES = "ka lo mi ne ru sa te vo zé ñu да 語".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score matches class digest spans ids node row m s part start content toxic".split()
)


def generate_text(seed, num_words):
    """Generate deterministic random text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = (rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls, empty and long texts, duplicates and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "one"),
        (5, generate_text("long", 30_000)),
        (6, generate_text("twice", 80)),
        (6, generate_text("twice", 80)),
        (7, generate_text("first of one id", 60)),
        (7, generate_text("second of one id", 60)),
        (None, generate_text("no id", 70)),
        (None, None),
        (
            -8,
            "A\u00a0 b\u2003 ▁ c  \r\n d\x00e 😀 İ e\u0301 \u0301x <|endoftext|> <s> it's\ufeff ",
        ),
        (2**62 + 1, "a" * 3000),
        (2**62 + 2, "ab " * 1000),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a repartitioned documents DataFrame that also has the ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def read_table_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def count_shingles(text, shingle_size=5):
    """Count the occurrences of each word shingle in the text."""
    words = regex.findall(r"[\pL\pM\pN]+", (text or "").lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return Counter(tuple(words[start : start + shingle_size]) for start in starts)


@cache
def _library(name):
    return tokenizers.Tokenizer.from_file(tokenizer_path(name))


def library_ids(text, name="word_bpe_49k.json"):
    """Return reference token ids by encoding the full text with the ``tokenizers`` library."""
    return _library(name).encode(text or "", add_special_tokens=False).ids
