import hashlib
from collections import defaultdict
from itertools import batched

import numpy as np
import pytest
from pyspark.sql.functions import lit

from matchloom.llm.manifest import TOP_TREE_ID, LeafSpec, Manifest, write_manifest
from matchloom.llm.merkle_log import TreeShape
from matchloom.llm.queries import build_manifest_report
from tests.llm.support import EDGE_CASE_ROWS, documents, records, canonicalize_rows

LEAVES = LeafSpec(fields=("doc_id", "text", "source"))


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_levels(leaves: list[str], fan_out: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], fan_out)])
    return levels


def postorder(levels: list[list], fan_out: int, index: int = 0) -> list:
    children = (
        range(index * fan_out, min((index + 1) * fan_out, len(levels[-2])))
        if len(levels) > 1
        else ()
    )
    return [
        *(
            node
            for child in children
            for node in postorder(levels[:-1], fan_out, child)
        ),
        levels[-1][index],
    ]


def build_proof_steps(levels: list[list[str]], index: int, fan_out: int) -> list[dict]:
    steps = []
    for level in levels[:-1]:
        first_sibling = index - index % fan_out
        steps.append(
            {
                "left": "".join(level[first_sibling:index]),
                "right": "".join(level[index + 1 : first_sibling + fan_out]),
            }
        )
        index //= fan_out
    return steps


def reference_manifest(
    entries: list[tuple], fan_out: int = 3
) -> tuple[list[dict], dict[int, list[str]]]:
    """Return the Merkle proof for each (source, doc_id, leaf) entry and the post-order log of each tree."""
    groups = defaultdict(list)
    for source, doc_id, leaf in entries:
        groups[source].append((doc_id is not None, doc_id or 0, leaf, doc_id))
    sources = sorted(
        groups, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_levels([entry[2] for entry in sorted(groups[source])], fan_out)
        for source in sources
    ]
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees], fan_out)
    proofs = [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": levels[-1][0],
            "root": top_tree[-1][0],
            "proof": build_proof_steps(levels, index, fan_out)
            + build_proof_steps(top_tree, tree_id, fan_out),
        }
        for tree_id, (source, levels) in enumerate(zip(sources, trees))
        for index, (_, _, leaf, doc_id) in enumerate(sorted(groups[source]))
    ]
    logs = {
        tree_id: postorder(levels, fan_out)
        for tree_id, levels in [*enumerate(trees), (TOP_TREE_ID, top_tree)]
        if levels[0]
    }
    return proofs, logs


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_positions_match_postorder_traversal(fan_out):
    shape = TreeShape(fan_out)
    for size in range(1, 130):
        heights = range(shape.height(size) + 1)
        levels = [
            [(level, index) for index in range(shape.width(size, level))]
            for level in heights
        ]
        actual = {
            node: shape.positions(size, node[0], np.array(node[1]))
            for level in levels
            for node in level
        }
        assert actual == {
            node: position for position, node in enumerate(postorder(levels, fan_out))
        }


def test_logs_and_proofs_match_reference_implementation(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    manifest = write_manifest(
        docs_df, str(tmp_path), LEAVES, TreeShape(3, tier_levels=2)
    )
    proofs, logs = reference_manifest(
        [
            (source, doc_id, hash_leaf(doc_id, text, source))
            for doc_id, text, source in rows
        ]
    )
    expected_log = [
        (tree_id, position, node)
        for tree_id, log in logs.items()
        for position, node in enumerate(log)
    ]
    assert canonicalize_rows(records(manifest.log())) == canonicalize_rows(expected_log)
    assert (manifest.root, manifest.records) == (
        proofs[0]["root"] if rows else None,
        len(rows),
    )
    actual = records(
        manifest.verify(docs_df).select(
            "doc_id", "leaf", "subroot", "root", "proof", "verified"
        )
    )
    assert canonicalize_rows(actual) == canonicalize_rows(
        {**proof, "verified": True} for proof in proofs
    )


def test_reloaded_manifest_verifies_intact_rows_and_rejects_modified_or_unknown_rows(
    spark, tmp_path, without_broadcast
):
    rows = [(doc_id, f"text {doc_id}", "hot") for doc_id in range(64)] + [
        (0, None, None)
    ]
    write_manifest(
        documents(spark, rows), str(tmp_path), LEAVES, TreeShape(2, tier_levels=3)
    )
    rows_to_verify = [
        rows[5],
        rows[5],
        (6, "text six", "hot"),
        (64, "text 64", "hot"),
        (0, "", None),
    ]
    results = records(
        Manifest(spark, str(tmp_path)).verify(documents(spark, rows_to_verify))
    )
    actual = [
        (row["doc_id"], row["verified"], row["proof"] and len(row["proof"]))
        for row in results
    ]
    expected = [
        (5, True, 7),
        (5, False, None),
        (6, False, 7),
        (64, False, None),
        (0, False, 1),
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


def test_diff_detects_removed_modified_and_added_rows_against_dataset_or_manifest(
    spark, tmp_path
):
    unchanged_rows = [row for row in EDGE_CASE_ROWS if row[2] is not None]
    before_df = documents(
        spark,
        [
            *unchanged_rows,
            (1, "lost", "gone"),
            (2, "old", "a"),
            (3, None, None),
            *[(None, "x", None)] * 3,
        ],
    )
    after_df = documents(
        spark,
        [
            *unchanged_rows,
            (1, "found", "new"),
            (2, "new", "a"),
            (3, "", None),
            (None, "x", None),
        ],
    )
    old_manifest = write_manifest(before_df, str(tmp_path / "earlier"), LEAVES)
    new_manifest = write_manifest(after_df, str(tmp_path / "later"), LEAVES)
    expected = [
        ("gone", 1, 1, 0),
        ("new", 1, 0, 1),
        ("a", 2, 1, 1),
        (None, 3, 1, 1),
        (None, None, 2, 0),
    ]
    assert canonicalize_rows(
        records(old_manifest.differences(after_df))
    ) == canonicalize_rows(expected)
    assert canonicalize_rows(
        records(new_manifest.changes_since(old_manifest))
    ) == canonicalize_rows(expected)
    assert records(new_manifest.differences(after_df)) == []
    assert (
        sum(
            row["removed"]
            for row in records(new_manifest.differences(documents(spark, [])))
        )
        == new_manifest.records
    )


def test_single_record_root_equals_leaf_hash(spark):
    docs_df = documents(spark, [(1, "é\n", None)]).withColumns(
        {"lang": lit("fr"), "n_chars": lit(2)}
    )
    leaf = digest("1:1", "-", "2:fr", "1:2", "3:é\n")
    assert build_manifest_report(docs_df, docs_df).collect() == [
        (1, leaf, leaf, leaf, digest(), leaf, True)
    ]
