"""Merkle manifests for verifying any single document of a dataset against one trusted root hash.

Hashes are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hex digests. The documents
of each group form a subtree, and the subtree roots form a top-level tree.

Each tree is split into aligned blocks, and a block stores each of its levels as one string. A parent's children are
then a fixed-width substring, and a node's siblings are the substrings on either side of it. Block roots become the
leaves of the next tier until one block remains. Proofs are propagated down once per block, so neither texts nor
per-document proofs are shuffled, and a group of any size is distributed across tasks. No Python UDFs are used.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import let
from wickline.operators.numbering import number_rows
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_EMPTY_PROOF = "CAST(array() AS array<struct<before string, after string>>)"


class TreeConfig(NamedTuple):
    """Number of children per parent and levels per block. Only ``fanout`` affects the hashes."""

    fanout: int = 2
    block_levels: int = 8


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or as ``-`` if it is null."""
    values = (F.col(field).cast("string") for field in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    shape: TreeConfig = TreeConfig(),
    **extra_cols: Column,
) -> DataFrame:
    """Return each document's ``doc_id``, any ``extra_cols``, and its ``leaf``, ``proof``, ``subroot`` and ``root``.

    Leaves are grouped by ``group_col`` and sorted by ``doc_id``. Every ``fanout`` consecutive nodes, including a
    shorter final chunk, are hashed into a parent until only the subroot remains. The subroots are combined into the
    root the same way, in the byte order of their groups. A proof lists the siblings ``before`` and ``after`` its node
    at each level, from the leaf up.

    Null groups and ids sort first, ties on id are broken by leaf hash, and each duplicate row gets its own leaf. Null
    and empty fields hash differently, and texts are never truncated. An empty table produces an empty manifest with
    no root. Other columns are ignored.
    """
    if shape.fanout < 2 or shape.block_levels < 1:
        raise ValueError(
            "a parent needs at least two children, and a block at least one level"
        )
    leaves = docs.select(
        F.coalesce(
            F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
        ).alias("tree"),
        "doc_id",
        leaf_digest(fields).alias("node"),
        F.struct(
            "doc_id", *(column.alias(name) for name, column in extra_cols.items())
        ).alias("item"),
        # Only used to spread duplicate rows across tasks. They are interchangeable, so the output is unaffected.
        F.monotonically_increasing_id().alias("arrival"),
    )

    def init_root_proof(roots: DataFrame) -> DataFrame:
        return roots.selectExpr("item.*", f"{_EMPTY_PROOF} AS proof", "node AS root")

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        top_level_leaves = number_rows(
            derive(subroots.drop("place"), name="tree", tree="''"),
            ["tree"],
            ["name"],
            "place",
        )
        return _build_proofs(
            top_level_leaves, shape, init_root_proof
        ).withColumnRenamed("node", "subroot")

    numbered = number_rows(
        checkpoint(leaves), ["tree"], ["doc_id", "node", "arrival"], "place"
    )
    proofs = _build_proofs(numbered, shape, build_subroot_proofs)
    return proofs.select(
        "doc_id", *extra_cols, F.col("node").alias("leaf"), "proof", "subroot", "root"
    )


def verify(manifest: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Recompute the root from ``leaf_col`` and each proof as ``folded_root``, and flag matches as ``verified``."""
    computed_root = F.aggregate(
        "proof",
        leaf_col,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )
    return derive(
        manifest.withColumn("folded_root", computed_root),
        verified="(folded_root = root) IS TRUE",
    )


def proof_digest() -> Column:
    """Return a fingerprint of a row's ``proof``: the hash of all its siblings, level by level and left to right."""
    return F.sha2(
        F.array_join(
            F.transform("proof", lambda step: F.concat(step.before, step.after)), ""
        ),
        256,
    )


def audit(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Check a copy of a dataset against its manifest, trusting only the ``root``.

    Returns each distinct ``leaf`` from either side with its ``doc_id``, its occurrence count (``found``), its number
    of distinct valid proofs (``proven``), and a ``status``: ``intact``, ``missing`` or ``unproven``. A modified
    document appears twice, as the missing original and as an unproven row.
    """
    leaf_counts = aggregate(
        docs.select("doc_id", leaf_digest(fields).alias("leaf")),
        ["doc_id", "leaf"],
        found="count(*)",
    )
    verified_entries = verify(manifest.withColumn("root", F.lit(root))).filter(
        "verified"
    )
    # Duplicate leaves can also have identical siblings, so their proofs differ only in which side the siblings are on.
    paths = verified_entries.selectExpr(
        "doc_id", "leaf", "sha2(to_json(proof), 256) AS path"
    )
    proof_counts = aggregate(
        paths, ["leaf"], listed_id="min(doc_id)", proven="count(DISTINCT path)"
    )
    joined = leaf_counts.join(proof_counts, "leaf", "full").fillna(
        0, ["found", "proven"]
    )
    status = "CASE WHEN found = proven THEN 'intact' WHEN found < proven THEN 'missing' ELSE 'unproven' END AS status"
    return joined.selectExpr(
        "IF(found > 0, doc_id, listed_id) AS doc_id", "leaf", "found", "proven", status
    )


def _build_proofs(
    nodes: DataFrame,
    shape: TreeConfig,
    build_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``item`` fields, hash and ``proof`` of each ``node``, given its ``tree`` and position (``place``).

    ``build_root_proofs`` takes the tree roots and returns the rest of their proofs. Any other columns it returns are
    propagated to the nodes.
    """
    blocks = checkpoint(_build_blocks(nodes, shape))
    root_expr = "string(element_at(levels, -1)) AS node"
    roots = blocks.selectExpr(
        "tree", "block AS place", root_expr, "struct(tree, block) AS item"
    )
    block_proofs = (
        build_root_proofs(roots)
        if roots.filter("place > 0").isEmpty()
        else _build_proofs(roots, shape, build_root_proofs).drop("node")
    )

    def attach_proof(item: Column, index: Column) -> Column:
        node = F.substring(
            F.col("levels")[0], index * _DIGEST_HEX_LENGTH + 1, _DIGEST_HEX_LENGTH
        ).cast("string")
        proof = F.concat(_siblings(F.col("levels"), index, shape.fanout), "proof")
        return F.struct(item.alias("item"), node.alias("node"), proof.alias("proof"))

    inherited_cols = block_proofs.drop("tree", "block", "proof").columns
    members = blocks.join(block_proofs, ["tree", "block"]).select(
        F.inline(F.transform("items", attach_proof)), *inherited_cols
    )
    return members.select("item.*", "node", "proof", *inherited_cols)


def _build_blocks(nodes: DataFrame, shape: TreeConfig) -> DataFrame:
    """Return each aligned ``block`` of a tree with its ordered ``items`` and its ``levels``, from leaves to root.

    Hex digests are stored as binary so that Spark can take a substring without scanning the preceding characters.
    """
    with_block = derive(nodes, block=f"place DIV {shape.fanout**shape.block_levels}")
    grouped = aggregate(
        with_block,
        ["tree", "block"],
        members="sort_array(collect_list(struct(place, node, item)))",
    )
    chunk_length = shape.fanout * _DIGEST_HEX_LENGTH

    def pack_level(hashes: Column) -> Column:
        return F.array_join(hashes, "").cast("binary")

    def build_parent_level(level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(level), F.lit(chunk_length))
        return pack_level(
            F.transform(
                starts,
                lambda start: F.sha2(F.substring(level, start, chunk_length), 256),
            )
        )

    def append_level(levels: Column, _height: Column) -> Column:
        """Append the parent level unless the tree's root has been reached.

        A single node is the root only in the first block, since any other block has more nodes to its left.
        """
        top_level = F.element_at(levels, -1)
        is_root = (F.col("block") == 0) & (F.length(top_level) == _DIGEST_HEX_LENGTH)
        return F.when(is_root, levels).otherwise(
            F.array_append(levels, let(top_level, build_parent_level))
        )

    heights = F.sequence(F.lit(1), F.lit(shape.block_levels))
    levels = F.aggregate(
        heights, F.array(pack_level(F.col("members.node"))), append_level
    )
    return grouped.select(
        "tree", "block", F.col("members.item").alias("items"), levels.alias("levels")
    )


def _siblings(levels: Column, leaf_index: Column, fanout: int) -> Column:
    """Return the proof steps within one block: the siblings before and after the path's node at each level."""

    def build_proof_step(level: Column, height: Column) -> Column:
        node_index = (leaf_index / F.pow(fanout, height)).cast("int")
        start = node_index * _DIGEST_HEX_LENGTH + 1
        digits_before = node_index % fanout * _DIGEST_HEX_LENGTH
        before = F.substring(level, start - digits_before, digits_before)
        after = F.substring(
            level,
            start + _DIGEST_HEX_LENGTH,
            (fanout - 1) * _DIGEST_HEX_LENGTH - digits_before,
        )
        return F.struct(
            before.cast("string").alias("before"), after.cast("string").alias("after")
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), build_proof_step)
