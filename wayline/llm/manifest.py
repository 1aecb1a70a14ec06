"""A Merkle manifest of a dataset: one root digest that covers every row, and a short inclusion proof per row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves of the top-level tree. The trees are
stored as a content-addressed DAG, in records that map a digest to its children. A leaf's `address` is the rank of its
group followed by its rank within the group, both in base `fan_out`. A proof is built by traversing down from the root:
each digit selects one child, and the other children are its siblings.

Requests with a common address prefix share that part of the traversal, so the root is looked up once rather than once
per row. Only digests are shuffled, never texts.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.frames import collect_aggregates, collect_sorted, union_all
from wayline.operators.ordering import (
    sort_globally,
    sort_and_number_rows,
    with_row_numbers,
)
from wayline.operators.skew import lookup_join, salted_join
from wayline.sources import files
from wayline.sources.scratch import stage

_EMPTY_PATH_SQL = (
    "CAST(array() AS array<struct<before: array<string>, after: array<string>>>)"
)
_MAX_FAN_OUT = 36


@dataclass(frozen=True)
class Layout:
    """Merkle tree settings: the `fields` hashed into a leaf, the grouping column and the maximum children per node."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fan_out: int = 8

    def __post_init__(self):
        if not 2 <= self.fan_out <= _MAX_FAN_OUT or "doc_id" not in self.fields:
            raise ValueError(
                f"The fan-out must be from 2 to {_MAX_FAN_OUT}, and a leaf must cover doc_id"
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's fields, each serialised as `<UTF-8 byte length>:<value>`, or `-` if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return F.sha2(F.concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree over the rows of a dataset.

    `leaves` has `doc_id`, `leaf` and `address`, and `nodes` has `digest` and `children`. Digests are lower-case
    hexadecimal, and a node's digest is the SHA-256 of its children's concatenated hex digests.

    The first `group_digits` digits of an address select the group. `depths` lists the distinct address lengths.
    """

    leaves: DataFrame
    nodes: DataFrame
    layout: Layout
    root: str | None
    group_digits: int
    depths: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame, layout: Layout = Layout()) -> "Manifest":
        """Build a manifest with one leaf per row. Groups sort bytewise and leaves by `doc_id` then digest, nulls first.

        At each level, every `fan_out` consecutive nodes get a parent, as does any remainder, until one node is left.
        A single leaf is its group's subroot, and a single subroot is the root. Null and empty values hash differently,
        long texts are not truncated, duplicate rows are separate leaves, and extra columns are ignored. For empty input
        there are no leaves and the root is None.
        """
        hashed = stage(
            docs.select(
                F.col(layout.group_by).alias("tree"),
                "doc_id",
                layout.leaf().alias("leaf"),
            )
        )
        leaves, group_digits, depths = _assign_leaf_addresses(hashed, layout.fan_out)
        leaf_nodes = leaves.selectExpr("address", "leaf AS digest")
        levels = [leaf_nodes.selectExpr("*", "array(digest) AS children").limit(0)]
        for depth in range(max(depths, default=0), 0, -1):
            child_nodes = levels[-1].drop("children")
            if depth in depths:
                child_nodes = child_nodes.union(
                    leaf_nodes.filter(f"length(address) = {depth}")
                )
            by_parent = child_nodes.groupBy(
                F.expr(f"left(address, {depth - 1}) AS parent")
            )
            parents = by_parent.agg(
                collect_sorted("digest", "address").alias("children")
            )
            digest = "sha2(array_join(children, ''), 256) AS digest"
            levels.append(
                stage(parents.selectExpr("parent AS address", digest, "children"))
            )
        root_row = (levels[-1] if len(levels) > 1 else leaf_nodes).first()
        nodes = stage(union_all(levels).drop("address").distinct())
        return cls(
            leaves, nodes, layout, root_row and root_row.digest, group_digits, depths
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for every leaf, or those whose `doc_id` is in `ids`.

        A proof has one entry per level from the leaf upwards, with the siblings `before` and `after` the path.
        """
        requested = self.leaves
        if ids is not None:
            requested = stage(
                lookup_join(
                    requested, ids.select("doc_id").distinct(), ["doc_id"], "semi"
                )
            )
        return self._descend(requested.drop("leaf"))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs` against the manifest. Returns the `proofs` columns of the leaf with its `doc_id`,
        the `folded_root` recomputed from that proof and the row's current content, and `verified` if it equals `root`.

        If an id has several leaves, a row is compared with the first leaf with the same content, or else the first with
        the same id. A row whose id is not in the manifest has null proof columns except `root`, and is not `verified`.
        Duplicate rows get the same result, and extra columns are ignored.
        """
        hashed = stage(docs.select("doc_id", self.layout.leaf().alias("found")))
        by_id = self.leaves.groupBy("doc_id").agg(F.min("address").alias("address"))
        by_content = self.leaves.groupBy(F.col("leaf").alias("found")).agg(
            F.min("address").alias("twin")
        )
        joined = salted_join(
            stage(salted_join(hashed, by_id, ["doc_id"], "left")),
            by_content,
            ["found"],
            "left",
        )
        proofs = self._descend(
            stage(
                joined.selectExpr(
                    "doc_id", "found", "coalesce(twin, address) AS address"
                )
            )
        )
        recomputed = proofs.withColumn("folded_root", fold("found", "proof")).drop(
            "found"
        )
        return recomputed.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))

    def faults(self) -> DataFrame:
        """Return the integrity errors in the manifest itself, as `fault`, `digest` and, for a leaf, `doc_id`.

        A node is 'altered' if its children do not hash to its digest. A leaf is 'unproved' if its address is
        unreachable or its proof fails verification. A valid manifest, including an empty one, returns no rows.
        """
        altered = self.nodes.filter(
            "digest IS DISTINCT FROM sha2(array_join(children, ''), 256)"
        )
        proofs = self._descend(self.leaves.withColumnRenamed("leaf", "listed"))
        unproved = proofs.filter(~fold("listed", "proof").eqNullSafe(F.col("root")))
        return altered.selectExpr("'altered' AS fault", "digest").unionByName(
            unproved.selectExpr("'unproved' AS fault", "listed AS digest", "doc_id"),
            allowMissingColumns=True,
        )

    def changes(self, newer: "Manifest") -> DataFrame:
        """Diff against a newer manifest. Returns each changed `doc_id` and its `change`: 'added', 'removed' or 'edited'.

        Neither dataset is read, and if the roots match the leaves are not read either. An id that gains or loses one of
        several rows counts as edited, and a null id is treated as a regular value.
        """
        if tuple(self.layout.fields) != tuple(newer.layout.fields):
            raise ValueError(
                "Manifests compare only if their leaves cover the same fields"
            )
        all_leaves = self.leaves.selectExpr("*", "1 AS before", "0 AS after").union(
            newer.leaves.selectExpr("*", "0", "1")
        )
        totals = F.expr("sum(before) AS before"), F.expr("sum(after) AS after")
        versions = (
            all_leaves.filter(F.lit(self.root != newer.root))
            .groupBy("doc_id", "leaf")
            .agg(*totals)
        )
        changed_ids = (
            versions.groupBy("doc_id")
            .agg(*totals, F.expr("any(before != after) AS differs"))
            .filter("differs")
        )
        change = "CASE WHEN before = 0 THEN 'added' WHEN after = 0 THEN 'removed' ELSE 'edited' END AS change"
        return changed_ids.selectExpr("doc_id", change)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory."""
        self.leaves.write.parquet(f"{path}/leaves.parquet")
        self.nodes.write.parquet(f"{path}/nodes.parquet")
        metadata = {
            "root": self.root,
            "group_digits": self.group_digits,
            "depths": self.depths,
        }
        files.write_text(
            self.nodes.sparkSession,
            f"{path}/head.json",
            json.dumps(metadata | asdict(self.layout)),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, root: str | None = None
    ) -> "Manifest":
        """Read a saved manifest. Anyone who can tamper with a dataset can also forge a matching manifest, so pass an
        independently published `root`; a mismatch raises ValueError."""
        metadata = json.loads(spark.read.text(f"{path}/head.json").first().value)
        if root is not None and metadata["root"] != root.lower():
            raise ValueError(
                f"The manifest in {path} has the root {metadata['root']}, not {root}"
            )
        layout = Layout(
            tuple(metadata.pop("fields")),
            metadata.pop("group_by"),
            metadata.pop("fan_out"),
        )
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}.parquet")
                for name in ("leaves", "nodes")
            ),
            layout,
            **metadata,
        )

    def _descend(self, requests: DataFrame) -> DataFrame:
        """Replace each request's `address` with the `leaf` at that address and its `subroot`, `root` and `proof`."""
        root = F.lit(self.root).cast("string")
        root_state = {"digest": root, "subroot": root, "path": F.expr(_EMPTY_PATH_SQL)}
        if any(self.depths):
            leaf_edges = requests.selectExpr(
                "*",
                "left(address, length(address) - 1) AS prefix",
                "right(address, 1) AS digit",
            )
            # Stage this row, or the optimiser would constant-fold the root into the joins and lose the join keys.
            frontier = stage(
                requests.sparkSession.sql("SELECT '' AS prefix").withColumns(root_state)
            )
            parents = self._reach(frontier, leaf_edges.select("prefix").distinct())
            resolved = self._turn(salted_join(leaf_edges, parents, ["prefix"], "left"))
        else:
            has_address = F.col("address").isNotNull()
            resolved = requests.withColumns(
                {name: F.when(has_address, value) for name, value in root_state.items()}
            )
        proof_columns = (
            F.col("digest").alias("leaf"),
            "subroot",
            root.alias("root"),
            F.reverse("path").alias("proof"),
        )
        return resolved.select(*requests.drop("address").columns, *proof_columns)

    def _reach(self, frontier: DataFrame, parents: DataFrame) -> DataFrame:
        """Traverse breadth-first to the nodes at the prefixes in `parents`, and return them with their `children`."""
        digits = parents.filter("prefix != ''").selectExpr(
            "prefix AS goal", "posexplode(split(prefix, '')) (i, digit)"
        )
        edges = stage(digits.selectExpr("left(goal, i) AS prefix", "digit").distinct())
        parent_levels = []
        for depth in range(max(self.depths)):
            expanded = salted_join(frontier, self.nodes, ["digest"])
            if depth + 1 in self.depths:
                parent_levels.append(expanded)
            if depth + 1 < max(self.depths):
                level_edges = edges.filter(f"length(prefix) = {depth}").hint("merge")
                frontier = stage(self._turn(expanded.join(level_edges, "prefix")))
        return union_all(parent_levels)

    def _turn(self, nodes: DataFrame) -> DataFrame:
        """Advance to the child selected by `digit`, and append its siblings to the `path`."""
        child_index = f"int(conv(digit, {_MAX_FAN_OUT}, 10))"
        before = f"slice(children, 1, {child_index})"
        after = f"slice(children, {child_index} + 2, {_MAX_FAN_OUT})"
        updates = {
            "prefix": "concat(prefix, digit)",
            "digest": f"get(children, {child_index})",
            "subroot": f"if(length(prefix) < {self.group_digits}, get(children, {child_index}), subroot)",
            "path": f"concat(path, array(struct({before} AS before, {after} AS after)))",
        }
        return nodes.withColumns(
            {name: F.expr(sql) for name, sql in updates.items()}
        ).drop("children", "digit")


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof, without access to the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, siblings: F.sha2(
            F.concat_ws("", siblings["before"], acc, siblings["after"]), 256
        ),
    )


def flatten_proof(proof: Column | str) -> Column:
    """Return all digests in a proof, level by level and from left to right."""
    return F.flatten(
        F.transform(
            proof, lambda siblings: F.concat(siblings["before"], siblings["after"])
        )
    )


def _assign_leaf_addresses(
    hashed: DataFrame, fan_out: int
) -> tuple[DataFrame, int, list[int]]:
    """Return the leaves with their addresses, the number of group digits, and the distinct address lengths.

    Ranks come from one global sort, so no single task has to sort a whole group.
    """

    def height_sql(n: str) -> str:
        return f"if({n} > 1, length(conv({n} - 1, 10, {fan_out})), 0)"

    def digits_sql(rank: str, n_digits: str | int) -> str:
        return f"lpad(conv({rank}, 10, {fan_out}), {n_digits}, '0')"

    ranked = with_row_numbers(stage(sort_globally(hashed, hashed.columns)))
    tree_stats = ranked.groupBy("tree").agg(
        F.expr("min(row_no) AS first"), F.expr(f"{height_sql('count(*)')} AS height")
    )
    trees = sort_and_number_rows(tree_stats, ["first"]).withColumnRenamed(
        "row_no", "tree_no"
    )
    group_digits, heights = collect_aggregates(
        trees, digits=height_sql("count(*)"), heights="collect_set(height)"
    ).values()
    address = f"concat({digits_sql('tree_no - 1', group_digits)}, {digits_sql('row_no - first', 'height')}) AS address"
    leaves = stage(
        lookup_join(ranked, trees, ["tree"]).selectExpr("doc_id", "leaf", address)
    )
    return leaves, group_digits, sorted(group_digits + height for height in heights)
