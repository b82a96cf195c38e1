"""Merkle manifests for datasets: a single root hash that commits to every record, with an inclusion proof for each.

Each group of records, such as a source, forms its own Merkle tree, and the group roots are the leaves of a top-level
tree. All trees are stored as postorder logs (see ``merkle_log``). Text is hashed in the task that reads it and is
never shuffled, and no task holds more than one block, regardless of group size.

Digests are lowercase hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from matchloom.llm.merkle_log import (
    LOG_SCHEMA,
    PROOF_STEP_TYPE,
    TreeShape,
    append_block,
    extract_proofs,
)
from matchloom.operators.keys import union_all
from matchloom.operators.numbering import with_row_numbers
from matchloom.operators.skew import broadcast_if_small, allow_skew_join
from matchloom.sources import files
from matchloom.workspace import Scratch, materialize, ship_library

# ID of the top-level tree over all groups. Group tree IDs start at 0.
TOP_TREE_ID = -1


@dataclass(frozen=True)
class LeafSpec:
    """Leaf definition: each leaf hashes a record's ``fields``, with one tree per ``group``, ordered by ``key``."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    key: str = "doc_id"

    def digest(self) -> Column:
        """Hash the fields, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if it is null."""
        string_cols = [F.col(name).cast("string") for name in self.fields]
        encoded_cols = (
            coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
            for col in string_cols
        )
        return sha2(concat(*encoded_cols), 256)

    def columns(self) -> list[Column]:
        return [
            F.col(self.group).alias("group"),
            F.col(self.key).alias("key"),
            self.digest().alias("digest"),
        ]


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof. This is all that is needed to verify a record."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof into one digest, ordered from leaf to root and left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


class Manifest:
    """A manifest committed to the directory ``path`` by ``write_manifest``. ``root`` is None for an empty dataset."""

    def __init__(self, spark: SparkSession, path: str):
        summary = json.loads(files.read_text(spark, f"{path}/summary.json"))
        self.root: str | None = summary["root"]
        self.records: int = summary["records"]
        self._spark, self._path = spark, path
        self._leaves = LeafSpec(**summary["leaves"])
        self._shape = TreeShape(**summary["shape"])
        self._groups = summary["groups"]
        self._largest = summary["largest"]

    def subroots(self) -> DataFrame:
        """Return one row per ``group`` with its ``tree`` ID, ``size`` and ``subroot``."""
        return self._spark.read.parquet(f"{self._path}/trees")

    def log(self) -> DataFrame:
        """Return the ``digest`` at each log ``position`` of each ``tree``."""
        return (
            self._log("groups")
            .union(self._log("top"))
            .select("tree", "position", "digest")
        )

    def verify(self, records: DataFrame) -> DataFrame:
        """Verify ``records``, either a subset or the full dataset, against the manifest.

        Returns each row's group and key, its computed ``digest``, the stored ``leaf``, ``subroot``, ``root``, the
        leaf's ``proof``, the ``folded_root`` recomputed from the digest and proof, and a ``verified`` flag.
        Rows with the same group and key are matched to that key's leaves in digest order. An unmatched row has nulls
        in all leaf-dependent columns and fails verification. Empty input produces empty output.
        """
        ship_library(self._spark)
        with Scratch(self._spark) as scratch:
            input_df = _with_row_numbers(
                records.select(self._leaves.columns()), scratch
            ).drop("row_no")
            stored_df = self._recorded().withColumnRenamed("digest", "leaf")
            joined_df = _null_safe_left_join(
                input_df, stored_df, "group", "key", "occurrence"
            )
            joined_df = materialize(
                joined_df.join(
                    self.subroots().select("tree", "subroot"), "tree", "left"
                )
            )
        proofs_df = self._with_proofs(
            joined_df.where("tree IS NOT NULL"),
            "groups",
            self._shape.tiers(self._largest),
        )
        return (
            proofs_df.unionByName(
                joined_df.where("tree IS NULL"), allowMissingColumns=True
            )
            .withColumn("root", lit(self.root).cast("string"))
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("digest"), F.col("proof"))
            )
            .select(
                F.col("group").alias(self._leaves.group),
                F.col("key").alias(self._leaves.key),
                "digest",
                "leaf",
                "subroot",
                "root",
                "proof",
                "folded_root",
                expr("coalesce(folded_root = root, false) AS verified"),
            )
        )

    def differences(self, records: DataFrame) -> DataFrame:
        """Diff a full copy of the dataset against the manifest. Unlike ``verify``, this also detects missing records.

        Returns each group and key that differs, with ``removed`` and ``added`` row counts; an updated row counts as
        one of each. The comparison is null-safe and counts duplicates, so the result is empty only for an exact copy.
        """
        return self._net_changes(
            self._recorded(), records.select(self._leaves.columns())
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return the ``differences`` from a ``previous`` version, without reading the records of either version.

        Groups whose subroot is unchanged are skipped.
        """
        if self._leaves != previous._leaves:
            raise ValueError("the manifests make their leaves differently")

        def get_changed_group_leaves(manifest: Manifest, other: Manifest) -> DataFrame:
            other_subroots = other.subroots().select(
                "group", "subroot", lit(True).alias("kept")
            )
            changed_trees = (
                _null_safe_left_join(
                    manifest.subroots(), other_subroots, "group", "subroot"
                )
                .where("kept IS NULL")
                .select("tree")
            )
            return manifest._recorded().join(
                broadcast_if_small(materialize(changed_trees)), "tree", "left_semi"
            )

        return self._net_changes(
            get_changed_group_leaves(previous, self),
            get_changed_group_leaves(self, previous),
        )

    def amended(
        self,
        path: str,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> "Manifest":
        """Write an updated manifest to ``path``, deleting the ``removed`` records and inserting the ``added`` ones.

        The result equals a full rebuild, but unchanged records are not read because their stored leaves are reused.
        Each removed row deletes one matching leaf; ``ValueError`` is raised if no matching leaf remains.
        """
        digests = self._recorded().select("group", "key", "digest")
        with Scratch(self._spark) as scratch:
            if removed is not None:
                removed_digests = scratch.table(removed.select(self._leaves.columns()))
                digests = scratch.table(digests.exceptAll(removed_digests))
                if (
                    unmatched_count := digests.count()
                    + removed_digests.count()
                    - self.records
                ):
                    raise ValueError(
                        f"{unmatched_count} of the removed records are not in the manifest"
                    )
            if added is not None:
                digests = digests.union(added.select(self._leaves.columns()))
            return _write_trees(digests, path, self._leaves, self._shape)

    def _recorded(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/leaves")

    def _net_changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        signed_dfs = (before, -1), (after, 1)
        return (
            union_all(
                df.select("group", "key", "digest", lit(sign).alias("sign"))
                for df, sign in signed_dfs
            )
            .groupBy("group", "key", "digest")
            .agg(F.sum("sign").alias("net"))
            .where("net != 0")
            .groupBy(
                F.col("group").alias(self._leaves.group),
                F.col("key").alias(self._leaves.key),
            )
            .agg(
                expr("sum(greatest(-net, 0)) AS removed"),
                expr("sum(greatest(net, 0)) AS added"),
            )
        )

    def _log(self, log_name: str) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(LOG_SCHEMA)).parquet(
            f"{self._path}/log/{log_name}/*"
        )

    def _with_proofs(
        self, requests: DataFrame, log_name: str, num_tiers: int, tier: int = 0
    ) -> DataFrame:
        """Add the inclusion ``proof`` for each requested node ``index`` in the base level of a tier.

        All nodes in a block share the path from the block's root upward, so the next tier is queried once per block.
        This keeps the siblings near the root, which every proof needs, from becoming hot keys.
        """
        shape = self._shape
        requests = requests.withColumn("block", expr(f"index DIV {shape.block_size}"))
        blocks = requests.select("tree", "size", "block").distinct()
        segments = (
            self._log(log_name)
            .where(F.col("tier") == tier)
            .select("tree", "block", "position", "digest")
        )
        if (log_name, tier) == ("groups", 0):
            blocks = materialize(blocks)
            segments = segments.join(
                broadcast_if_small(blocks), ["tree", "block"], "left_semi"
            )
        proof_type = ArrayType(from_arrow_type(PROOF_STEP_TYPE))
        segments = segments.withColumn("proof", lit(None).cast(proof_type))
        if tier + 1 < num_tiers:
            upper_proofs = self._with_proofs(
                blocks.withColumnRenamed("block", "index"),
                log_name,
                num_tiers,
                tier + 1,
            )
            segments = segments.unionByName(
                upper_proofs.selectExpr("tree", "index AS block", "proof"), True
            )
        elif log_name == "groups":
            top_requests = blocks.selectExpr(
                f"{TOP_TREE_ID}L AS tree", f"{self._groups}L AS size", "tree AS index"
            )
            upper_proofs = self._with_proofs(
                top_requests, "top", shape.tiers(self._groups)
            )
            segments = segments.unionByName(
                upper_proofs.selectExpr("index AS tree", "0L AS block", "proof"), True
            )
        return (
            requests.groupBy("tree", "block")
            .cogroup(segments.groupBy("tree", "block"))
            .applyInArrow(
                lambda block_requests, segment: extract_proofs(
                    shape, tier, block_requests, segment
                ),
                StructType([*requests.schema, StructField("proof", proof_type)]),
            )
        )


def write_manifest(
    records: DataFrame,
    path: str,
    leaf_spec: LeafSpec = LeafSpec(),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write a manifest of ``records`` to the new directory ``path``. The summary file acts as the commit marker.

    Groups and keys are sorted ascending, with nulls first and strings in UTF-8 byte order. Every row becomes a leaf,
    including duplicates, and ties on the key are broken by digest. Null and empty text hash differently, and text is
    never truncated. Other columns are ignored. Empty input produces a manifest with no root.
    """
    return _write_trees(records.select(leaf_spec.columns()), path, leaf_spec, shape)


def _write_trees(
    digests: DataFrame, path: str, leaf_spec: LeafSpec, shape: TreeShape
) -> Manifest:
    spark = digests.sparkSession
    ship_library(spark)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def write_logs(leaves: DataFrame, log_name: str, max_tree_size: int) -> DataFrame:
        """Write the Merkle logs for ``leaves`` tier by tier, and return each ``tree`` with its root ``digest``."""
        nodes = leaves.selectExpr(
            "tree",
            "size",
            f"index DIV {shape.block_size} AS block",
            "index AS position",
            "digest",
        )
        logs = []
        for tier in range(shape.tiers(max_tree_size)):
            logs.append(
                write_and_reload(
                    _append_blocks(nodes, shape, tier), f"log/{log_name}/{tier}"
                )
            )
            nodes = logs[-1].where(f"tier > {tier} AND NOT is_root")
        return union_all(logs).where("is_root").select("tree", "digest")

    with Scratch(spark) as scratch:
        numbered_df = _with_row_numbers(digests, scratch)
        group_ranges = numbered_df.groupBy("group").agg(
            F.min("row_no").alias("first_row"), count("*").alias("size")
        )
        trees = with_row_numbers(group_ranges, ["first_row"], "tree", scratch, start=0)
        num_groups, num_records, max_group_size = (
            trees.agg(count("*"), F.sum("size"), F.max("size")).fillna(0).first()
        )
        indexed_df = _null_safe_left_join(numbered_df, trees, "group").withColumn(
            "index", expr("row_no - first_row")
        )
        roots = write_logs(
            write_and_reload(indexed_df.drop("row_no", "first_row"), "leaves"),
            "groups",
            max_group_size,
        )
        trees = write_and_reload(
            trees.join(roots, "tree").selectExpr(
                "group", "tree", "size", "digest AS subroot"
            ),
            "trees",
        )
    top_leaves = trees.selectExpr(
        f"{TOP_TREE_ID}L AS tree",
        f"{num_groups}L AS size",
        "tree AS index",
        "subroot AS digest",
    )
    root_row = write_logs(top_leaves, "top", num_groups).first()
    summary = {
        "root": root_row and root_row.digest,
        "records": num_records,
        "groups": num_groups,
        "largest": max_group_size,
    }
    settings = {"leaves": asdict(leaf_spec), "shape": asdict(shape)}
    files.write_new_text(spark, f"{path}/summary.json", json.dumps(summary | settings))
    return Manifest(spark, path)


def _append_blocks(nodes: DataFrame, shape: TreeShape, tier: int) -> DataFrame:
    blocks = nodes.groupBy("tree", "block")
    return blocks.applyInArrow(
        lambda base_nodes: append_block(shape, tier, base_nodes),
        from_arrow_schema(LOG_SCHEMA),
    )


def _with_row_numbers(digests: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a global ``row_no`` ordered by ``group``, ``key`` and ``digest``, and an ``occurrence`` index per key."""
    # A unique tiebreaker column lets the sort split a large run of duplicate rows across partitions.
    digests = scratch.table(digests.withColumn("copy", monotonically_increasing_id()))
    numbered_df = with_row_numbers(
        digests, digests.columns, "row_no", scratch, start=0
    ).drop("copy")
    key_stats = numbered_df.groupBy("group", "key").agg(
        F.min("row_no").alias("first_row"), count("*").alias("rows")
    )
    return _null_safe_left_join(
        numbered_df, allow_skew_join(key_stats.where("rows > 1")), "group", "key"
    ).selectExpr(*numbered_df.columns, "coalesce(row_no - first_row, 0) AS occurrence")


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join on ``join_keys`` using null-safe equality."""
    lookup_df = lookup_df.withColumnsRenamed(
        {name: f"other_{name}" for name in join_keys}
    )
    conditions = [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in join_keys]
    return df.join(lookup_df, conditions, "left").drop(
        *(f"other_{name}" for name in join_keys)
    )
