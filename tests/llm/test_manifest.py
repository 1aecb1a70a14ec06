import hashlib
import itertools
import random
from dataclasses import replace

import pytest

from tests.llm.samples import with_conflicting_columns, sort_rows, table
from tests.samples import collect_sorted_rows
from wayline.llm.manifest import Layout, Manifest, fold, flatten_proof

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each input node's proof: its sibling hashes, ordered from the bottom level up."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            group_start = position - position % fan_out
            proof += (
                nodes[group_start:position]
                + nodes[position + 1 : group_start + fan_out]
            )
        nodes = [
            sha256_hex(*children) for children in itertools.batched(nodes, fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def expected_proofs(rows, fan_out=8):
    """Return the expected `doc_id`, `leaf`, `subroot`, `root` and sibling hashes for each row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        build_merkle_tree([leaf_of(row) for row in group], fan_out) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return sort_rows(
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, proofs)
    )


def make_documents_df(spark, rows):
    return with_conflicting_columns(table(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS leaf", "2 AS address", "3 AS tree"
    )


def collect_proofs(proofs_df):
    return collect_sorted_rows(
        proofs_df.select("doc_id", "leaf", "subroot", "root", flatten_proof("proof"))
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    lang_counts = {
        None: 3,
        "": 1,
        "en": 65,
        "de": 64,
        "é": 9,
        "Z": 8,
        "\uffff": 2,
        "😀": 1,
        "fr": 17,
        "es": 7,
    }
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    texts = [None, "", "-", "Grüße 😀", "long " * 20_000]
    ids = rng.sample(range(-50, 500), len(langs))
    rows = [
        (i, rng.choice([None, "web"]), lang, i % 3 or None, rng.choice(texts))
        for i, lang in zip(ids, langs)
    ]
    return rows + [
        (None, None, "es", 0, "no id"),
        (900, "a", "es", 1, "x"),
        (900, "a", "es", 1, "y"),
    ]


@pytest.fixture(scope="module")
def manifest(spark, odd_rows):
    return Manifest.of(make_documents_df(spark, odd_rows))


def test_proofs_match_reference_merkle_tree(manifest, odd_rows):
    proofs_df = manifest.proofs()
    assert collect_proofs(proofs_df) == expected_proofs(odd_rows)
    assert collect_sorted_rows(proofs_df.select(fold("leaf", "proof")).distinct()) == [
        (manifest.root,)
    ]


def test_duplicate_rows_share_nodes_but_have_separate_proofs(spark):
    session = spark.newSession()
    session.conf.set("spark.wayline.pieceRows", "5")
    rows = [(1, "a", "en", 1, "same")] * 90 + [(2, "a", "en", 1, "other")]
    manifest = Manifest.of(make_documents_df(session, rows), Layout(fan_out=5))
    assert collect_proofs(manifest.proofs()) == expected_proofs(rows, 5)
    assert manifest.nodes.count() == 5


def test_loaded_manifest_returns_proofs_for_requested_ids(
    spark, manifest, odd_rows, tmp_path
):
    manifest.save(str(tmp_path))
    requested_ids = [odd_rows[3][0], odd_rows[40][0], None, 12345]
    proofs_df = Manifest.load(spark, str(tmp_path)).proofs(
        table(spark, "doc_id long", [(i,) for i in requested_ids * 2])
    )
    assert collect_proofs(proofs_df) == [
        row for row in expected_proofs(odd_rows) if row[0] in requested_ids
    ]


def test_audit_detects_modified_and_unknown_rows(spark, manifest, odd_rows):
    modified_rows = [
        (*odd_rows[10][:4], "forged"),
        (odd_rows[11][0], "web", "xx", *odd_rows[11][3:]),
    ]
    input_rows = (
        odd_rows[12:]
        + odd_rows[-2:]
        + modified_rows
        + [(900, "a", "es", 1, "z"), (777, "web", "en", 3, "new")]
    )
    audit_rows = manifest.audit(make_documents_df(spark, input_rows)).collect()
    failures_by_id = {row.doc_id: row for row in audit_rows if not row.verified}
    assert (
        len(audit_rows) == len(input_rows)
        and sum(not row.verified for row in audit_rows) == 4
    )
    assert failures_by_id.keys() == {odd_rows[10][0], odd_rows[11][0], 900, 777}
    assert failures_by_id[odd_rows[10][0]].leaf == leaf_of(odd_rows[10])
    assert failures_by_id[777][1:] == (None, None, manifest.root, None, None, False)


def test_load_rejects_root_hash_mismatch(spark, manifest, tmp_path):
    manifest.save(str(tmp_path))
    assert (
        Manifest.load(spark, str(tmp_path), manifest.root.upper()).root == manifest.root
    )
    with pytest.raises(ValueError, match="has the root"):
        Manifest.load(spark, str(tmp_path), sha256_hex("another"))


def test_reports_leaves_affected_by_corrupted_or_missing_nodes(spark):
    rows = [(n, "web", "en", 1, "x") for n in range(9)]
    leaves = list(map(leaf_of, rows))
    valid_manifest = Manifest.of(make_documents_df(spark, rows), Layout(fan_out=3))
    nodes = dict(collect_sorted_rows(valid_manifest.nodes)) | {
        sha256_hex(*leaves[:3]): [sha256_hex("forged"), sha256_hex("too"), leaves[2]]
    }
    del nodes[sha256_hex(*leaves[6:])]
    corrupted_manifest = replace(
        valid_manifest,
        nodes=table(
            spark, "digest string, children array<string>", list(nodes.items())
        ),
    )
    leaf_faults = sorted(("unproved", leaves[n], n) for n in (0, 1, 2, 6, 7, 8))
    assert collect_sorted_rows(corrupted_manifest.faults()) == [
        ("altered", sha256_hex(*leaves[:3]), None),
        *leaf_faults,
    ]
    assert (
        collect_sorted_rows(valid_manifest.faults())
        == collect_sorted_rows(Manifest.of(make_documents_df(spark, [])).faults())
        == []
    )


def test_manifest_diff_reports_added_edited_and_removed_documents(spark):
    def build_manifest(*rows):
        return Manifest.of(
            make_documents_df(
                spark, [(doc_id, None, "en", 0, text) for doc_id, text in rows]
            )
        )

    before = build_manifest(
        (1, "same"), (2, None), (3, "gone"), (4, "twice"), (4, "twice"), (None, "no id")
    )
    after = build_manifest((1, "same"), (2, ""), (4, "twice"), (5, "new"))
    expected = [
        (2, "edited"),
        (3, "removed"),
        (4, "edited"),
        (5, "added"),
        (None, "removed"),
    ]
    assert collect_sorted_rows(before.changes(after)) == expected
    assert collect_sorted_rows(before.changes(before)) == []
    with pytest.raises(ValueError):
        before.changes(replace(after, layout=Layout(fields=("doc_id", "text"))))


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    known_row = (1, None, None, None, None)
    unknown_row = (2, None, None, None, None)
    audit_df = Manifest.of(make_documents_df(spark, [known_row])).audit(
        make_documents_df(spark, [known_row, unknown_row])
    )
    leaf = sha256_hex("1:1----")
    assert collect_sorted_rows(audit_df) == [
        (1, leaf, leaf, leaf, [], leaf, True),
        (2, None, None, leaf, None, None, False),
    ]
    empty_manifest = Manifest.of(make_documents_df(spark, []))
    assert empty_manifest.root is None and collect_proofs(empty_manifest.proofs()) == []
    assert collect_sorted_rows(
        empty_manifest.audit(make_documents_df(spark, [known_row])), "verified"
    ) == [(False,)]
