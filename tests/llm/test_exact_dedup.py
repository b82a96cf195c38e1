import hashlib
from collections import defaultdict

from pyspark.sql.functions import length

from matchloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    records,
    canonicalize_rows,
)


def group_ids_by_text(rows) -> dict[str, list]:
    """Group document IDs by normalized text, sorted so that the ID to keep is last."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    return {
        text: sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in groups.items()
    }


def reference_dedup(rows) -> list[tuple]:
    return [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_ids_by_text(rows).items()
        for doc_id in ids
    ]


def test_find_duplicates_matches_brute_force(spark, rows):
    assert canonicalize_rows(
        records(find_exact_duplicates(documents(spark, rows)))
    ) == canonicalize_rows(reference_dedup(rows))


def test_lowercases_only_ascii_letters(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "CAFÉ"), (2, "cafÉ"), (3, "café"), (4, "K"), (5, "k")])
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        1: 2,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_hash_collisions_do_not_merge_different_texts(spark):
    result_df = find_exact_duplicates(
        documents(spark, EDGE_CASE_ROWS), digest=lambda content: length(content) % 2
    )
    assert canonicalize_rows(records(result_df.drop("digest"))) == canonicalize_rows(
        row[:4] for row in reference_dedup(EDGE_CASE_ROWS)
    )


def test_merges_hot_key_across_tasks_and_salts(spark, without_broadcast):
    rows = [
        (doc_id, "Hot" if doc_id % 3 else f"cold {doc_id}") for doc_id in range(3_000)
    ]
    result_df = find_exact_duplicates(documents(spark, rows, partitions=11), salts=4)
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_dedup(rows)
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(ids[-1], text) for text, ids in group_ids_by_text(rows).items()]
    assert canonicalize_rows(
        (row["doc_id"], ascii_lower(row["text"])) for row in records(deduped_df)
    ) == canonicalize_rows(expected)


def test_drops_duplicate_that_shares_id_with_retained_row(spark, without_broadcast):
    unique_rows = [(doc_id, f"text {doc_id}") for doc_id in range(10, 300)]
    rows = [
        (1, "own"),
        (1, "copy"),
        (2, "COPY"),
        (None, "copy"),
        (3, "twice"),
        (3, "twice"),
        *unique_rows,
    ]
    deduped_rows = records(
        drop_exact_duplicates(documents(spark, rows)).select("doc_id", "text")
    )
    assert canonicalize_rows(deduped_rows) == canonicalize_rows(
        [(1, "own"), (2, "COPY"), (3, "twice"), *unique_rows]
    )
