"""Naive reference implementation of Merkle trees and inclusion proofs."""

import hashlib
from collections import defaultdict


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def fold(node_hash, proof):
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def tree(nodes, fanout):
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            positions[leaf_index], offset = divmod(positions[leaf_index], fanout)
            siblings = sibling_groups[positions[leaf_index]]
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes = [digest(*siblings) for siblings in sibling_groups]
    return nodes[0] if nodes else None, proofs


def manifest(rows, fanout=16):
    """Yield (row, leaf, subroot, root, proof) for each row of the ``documents`` table."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_source[row[3] is not None, (row[3] or "").encode()].append(row)
    groups = [rows_by_source[source_key] for source_key in sorted(rows_by_source)]
    subtrees = [tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            yield row, leaf_of(row), subroot, root, proof + subroot_proof
