"""Plain Python versions of document jobs, to compare with."""

import re

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def runs(found, length):
    return [" ".join(found[i : i + length]) for i in range(len(found) - length + 1)]


def components(nodes, links):
    """The smallest node reachable from each node."""
    roots = {node: node for node in nodes}

    def root(node):
        while roots[node] != node:
            node = roots[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        roots[high] = low
    return {node: root(node) for node in nodes}
