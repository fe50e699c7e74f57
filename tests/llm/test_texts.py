import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from stopwise.llm import tables
from stopwise.llm.tables import (
    deduplicate_by_id,
    salted_join,
    filter_by_ids,
    with_next_row,
    exclude_ids,
)
from stopwise.llm.texts import (
    LOWER_CASE,
    chunks,
    space_delimited_words,
    word_array,
    word_hashes,
)
from tests.llm.samples import words_of

TEXTS = st.lists(
    st.none() | st.text("aAb \n\x00é\u00a0", max_size=40), min_size=1, max_size=8
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words, hashes = [], []
    for row_slice, chunk in chunks(pa.array(texts, pa.string()), 700):
        delimited = space_delimited_words(chunk, LOWER_CASE)
        assert word_array(delimited).sizes.tolist() == [
            len(words_of(text)) for text in texts[row_slice]
        ]
        words += [
            word.decode()[:-1] for word in word_array(delimited).values.to_pylist()
        ]
        hashes += word_hashes(delimited).values.tolist()
    assert words == [word for text in texts for word in words_of(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_deduplicate_keeps_one_row_per_id(table):
    rows = [
        (1, "b", 1),
        (1, "a", 2),
        (1, None, 3),
        (2, "c", 4),
        (2, "c", 4),
        (3, None, 5),
        (None, "d", 6),
    ]
    deduplicated_df = deduplicate_by_id(
        table("doc_id long, text string, row int", rows)
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "a", 2),
        (2, "c", 4),
        (3, None, 5),
    ]


def test_id_filters_return_same_rows_with_and_without_broadcast(spark, monkeypatch):
    df = spark.range(6).select((-col("id")).alias("other"), "id")
    ids_df = spark.range(4, 9)
    for limit in (0, 100):
        monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", limit)
        assert sorted(map(tuple, filter_by_ids(df, ids_df).collect())) == [
            (-5, 5),
            (-4, 4),
        ]
        assert sorted(row.id for row in exclude_ids(df, ids_df).collect()) == [
            0,
            1,
            2,
            3,
        ]


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_with_next_row_uses_descending_id_order(table, count):
    rows = [(i**3 - 50, f"text {i}" if i % 3 else None) for i in range(count)]
    paired_df = with_next_row(table("doc_id long, text string", rows), ["text"])
    assert sorted(map(tuple, paired_df.collect())) == [
        (*row, rows[i - 1][1]) for i, row in enumerate(rows)
    ]


def test_salted_join_matches_unsalted_join(spark, table):
    skewed_df = spark.range(300).withColumn("key", least(col("id") % 9, lit(2)))
    lookup_df = table(
        "key long, name string", [(2, "hot"), (2, "twice"), (1, "cold"), (7, "unused")]
    )
    for how in ("inner", "left"):
        salted_df = salted_join(skewed_df, lookup_df, "key", "id", how)
        assert sorted(map(str, salted_df.collect())) == sorted(
            map(str, skewed_df.join(lookup_df, "key", how).collect())
        )
