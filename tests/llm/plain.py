"""Plain Python versions of text operators, for small inputs."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def trie(conversations: dict) -> list[tuple]:
    """Nodes of the prefix trie of ``conversations`` (id: list of (role, text)), sorted."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    smallest = {k: min((c for c, _ in m if c is not None), default=None) for k, m in members.items()}
    leaves, saved, rows = {}, {}, []
    for key in sorted(members, key=len, reverse=True):
        leaves[key] = sum(leaves[c] for c in children[key]) or 1
        saved[key] = sum(saved[c] for c in children[key]) + (len(members[key]) - 1) * len(key[-1][1] if key else "")
        ends = sorted(c for c, last in members[key] if last and c is not None)
        rows.append((smallest[key], len(key), smallest[key[:-1]] if key else None, len(members[key]), len(children[key]),
                     leaves[key], saved[key], digest(",".join(map(str, ends)))))
    return sorted(rows, key=repr)


def _tree(digests: list[str]) -> tuple[str, list[list]]:
    """The top, and for each digest its siblings (left, right) on the way up."""
    paths, groups = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [digests[at:at + 8] for at in range(0, len(digests), 8)]
        for place, below in enumerate(groups):
            run, slot = runs[place // 8], place % 8
            for leaf in below:
                paths[leaf].append((run[:slot], run[slot + 1:]))
        groups = [sum(groups[at:at + 8], []) for at in range(0, len(groups), 8)]
        digests = [digest(*run) for run in runs]
    return digests[0], paths


def manifest(rows: list[tuple], found_text) -> list[tuple]:
    """``rows`` (doc_id, source, lang, n_chars, text) against a Merkle tree of them, where
    ``found_text`` gives a row's text as found later; sorted."""
    def leaf(row: tuple) -> str:
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append(row)
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in order:
        languages[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append(_tree([leaf(row) for row in languages[lang]]))
    if not trees:
        return []
    root, above = _tree([top for top, _ in trees])
    out = []
    for lang, (subroot, paths), upper in zip(order, trees, above):
        for row, path in zip(languages[lang], paths):
            siblings = path + upper
            top = leaf((*row[:4], found_text(row)))
            for left, right in siblings:
                top = digest(*left, top, *right)
            out.append((row[0], leaf(row), subroot, root, digest(*[s for left, right in siblings for s in left + right]),
                        top, top == root))
    return sorted(out, key=repr)
