"""Small test corpora and helpers. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import frame

WORD = re.compile(r"[^\x20\x09-\x0d]+")
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)

# Tokenizer edge cases: unusual whitespace, punctuation, accents, special tokens and rare scripts.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0 　▁�￿́.,'!-<>",
    *"abeinrst019ΣİßéÉ港外⚓𝔘🚢",
    *(
        "  ",
        "    ",
        "\n\n",
        " the",
        "ing",
        "'s",
        "'ll",
        "...",
        "<s>",
        "<unk>",
        "<0x41>",
    ),
    *("<|endoftext|>", "<|startoftext|>"),
]
EDGE_CASE_TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "the an er in on re ed nd ha at en es of or nt ea ti to".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    )
    return "".join(words).strip()


EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (-(2**63), " \t\r\n"),
    (2**63 - 1, "One"),
    (5, generate_text(1, 60)),
    (5, generate_text(1, 60)),
    (9, generate_text(1, 60)),
    (None, generate_text(2, 40)),
    (11, generate_text(3, 70_000)),
    (12, "ab" * 20_000),
    (13, "".join(FRAGMENTS) * 3),
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words N_TOKENS ids kept score spans fingerprint anchors shard slot offset key row rank "
    "size length bucket group label start _result _results _identity _all _slice"
).split()


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return frame(spark, rows, "doc_id bigint, text string")


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Create edge-case documents with extra columns that have problematic names or types."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    extra_columns |= {
        "a.b": F.create_map(F.lit(1), F.lit(2)),
        "lang": F.lit(None).cast("string"),
    }
    return documents(spark, rows).coalesce(2).withColumns(extra_columns)


def assert_extra_columns_preserved(result_df, *replaced):
    """Assert each :func:`make_edge_case_documents` extra column remains once, unless replaced."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    assert "a.b" in names
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert {dict(result_df.dtypes)[name] for name in preserved_columns} == {"string"}


def normalize_rows(rows):
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
